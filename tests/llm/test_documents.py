"""The document operators against brute force, on small rows that hold the odd cases."""

import base64
import os
import random
import re
import struct
import time
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendlens.llm import (
    bpe,
    exact_duplicates,
    language_model,
    mixing,
    near_duplicates,
    personal_data,
    quality_rules,
    shards,
    token_records,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, size string"
PROSE = "the quick brown fox jumps over a lazy dog while seven wizards mix black quartz in very big jugs of plum jam"


def rows():
    """Made-up texts: empty, blank, null, long, repeated, near copies, mixed case and other scripts."""
    near = [PROSE.replace("fox", w) + f" {PROSE}" * 3 for w in ("fox", "cat", "owl")]
    texts = [None, "", " \n\t ", "a", "A", "É é", PROSE, PROSE.upper(), *near, near[0], "spam " * 400, PROSE * 30]
    texts += [" ".join(f"w{i * j % 97}" for j in range(60)) for i in range(1, 30)]
    return [(i, t, None, f"s{i % 3}" if i % 4 else None, len(t or ""), "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return {r[0]: r[1] or "" for r in rows()}


def test_exact_duplicates_match_grouping_by_text(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t.encode().lower()].append(i)
    for r in exact_duplicates.exact_duplicates(docs, first_digit=4, growth=2).collect():
        same = groups[texts[r.doc_id].encode().lower()]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))


def test_one_of_repeated_rows_without_id_is_kept(spark):
    twice = spark.createDataFrame([(None, "x"), (None, "x"), (None, None), (None, "")], "doc_id long, text string")
    assert exact_duplicates.drop_exact_duplicates(twice).count() == 2


def test_first_of_near_copies_stays(docs, texts):
    label = components({i: simhash(t) for i, t in texts.items()})
    assert sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()) == sorted(set(label.values()))


def simhash(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def test_near_duplicates_match_comparing_all_pairs(docs, texts):
    prints = {i: simhash(t) for i, t in texts.items()}
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.id: r.fp & (1 << 64) - 1 for r in found} == prints
    assert {r.id: r.component_id for r in found} == components(prints)


def test_long_posting_lists_lose_no_link(spark):
    values = [0b111 << 3 * i for i in range(12)] + [0b1111_1111 << 40, 0b1_1111_1111 << 40]
    fps = spark.createDataFrame([(v,) for v in values], "fp long")
    links = near_duplicates.fingerprint_links(fps, longest_list=2)
    found = {r.node: r.component for r in near_duplicates.connected_components(links).collect()}
    expected = components(dict(enumerate(values)))
    together = defaultdict(set)
    for i, root in expected.items():
        together[root].add(found.get(values[i], values[i]))
    assert all(len(s) == 1 for s in together.values()) and len(together) == len({min(s) for s in together.values()})


def test_quality_counts_and_verdicts(docs, texts):
    for r in quality_rules.with_quality(docs).collect():
        words = texts[r.doc_id].encode().split()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            if times[w] > 1:
                covered.update(range(i, i + 8))
        assert (r.quality.n_words, r.quality.n_repeat_words) == (len(words), len(covered))
        assert r.quality.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        if texts[r.doc_id].startswith("spam spam"):
            assert not r.quality.in_band
        if texts[r.doc_id] == PROSE:
            assert r.quality.kept


def test_encoded_end_of_a_text_is_out_of_band():
    # Made-up text: varied words, then encoded random bytes that do not fill a second chunk.
    rng = random.Random(5)
    words = ["".join(rng.choices("etaoinshr", k=rng.randint(2, 7))) for _ in range(150)]
    clean = " ".join(rng.choices(words, k=600)).encode()[:2100]
    encoded = base64.b64encode(rng.randbytes(1400))
    judged = quality_rules._judged(quality_rules.pa.array([clean, clean + encoded])).to_pylist()
    assert [(r["n_chunks"], r["n_bad_chunks"], r["in_band"]) for r in judged] == [(2, 0, True), (2, 1, False)]
    assert quality_rules.DOCUMENT_BANDS[4][1] <= judged[1]["ratio"] <= quality_rules.DOCUMENT_BANDS[4][2]


def test_shards_are_contiguous_and_balanced(spark, docs):
    sizes = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("bytes"))
    found = shards.balanced_shards(sizes, 4, size="bytes").orderBy("doc_id").collect()
    assert [r["shard"] for r in found] == sorted(r["shard"] for r in found)
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r)
    largest, total = max(r["bytes"] for r in found), sum(r["bytes"] for r in found)
    for members in slots.values():
        assert [m["slot"] for m in members] == list(range(len(members)))
        assert abs(sum(m["bytes"] for m in members) - total / 4) <= largest
    assert shards.balanced_shards(sizes.limit(0), size="bytes").count() == 0


def test_mix_meets_targets_and_repeats(spark):
    many = [(i, f"s{i % 4}" if i % 5 else None, 40 + i % 7) for i in range(2000)]
    sized = spark.createDataFrame(many, "doc_id long, source string, size long")
    taken, targets = Counter(), {}
    for r in mixing.drawn_pieces(sized, "doc_id", block_words=64).collect():
        taken[r["source"]] += r["words"] * r["times"]
        targets[r["source"]] = (r["target"], r["source_size"])
        assert r["times"] <= 2
    for source, (target, size) in targets.items():
        assert target <= 2 * size and abs(taken[source] - target) <= 130
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(s for _, _, s in many))


def test_drawn_blocks_are_not_copied_to_every_task(spark):
    sized = spark.createDataFrame([(i, "ab"[i % 2], 50) for i in range(40)], "doc_id long, source string, size long")
    plan = mixing.drawn_pieces(sized, "doc_id", block_words=8)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [number" in plan


def test_permutation_reaches_every_index(spark):
    for n in (1, 2, 97):
        at = mixing.permuted(F.col("id"), F.lit(n).cast("long"), F.lit(3))
        assert sorted(r[0] for r in spark.range(n).select(at).collect()) == list(range(n))


def test_mixed_documents_keep_their_columns(docs):
    mixed = mixing.mix_sources(docs, block_words=50)
    assert mixed.columns == docs.columns
    assert all(r.n_chars == len(r.text) and r.text.strip() for r in mixed.collect())


def test_every_mixed_row_is_an_unbroken_passage(spark):
    texts = {i: " ".join(f"d{i}w{j}" for j in range(size)) for i, size in enumerate([900, 5, 40, 333, 1, 0, 700])}
    docs = spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in texts.items()], "doc_id long, text string, source string")
    rows = mixing.mix_sources(docs, block_words=16).collect()
    assert all(r.text in texts[r.doc_id] for r in rows)
    drawn = mixing.drawn_pieces(docs.withColumn("size", F.size(F.split("text", " ")).cast("long")), "doc_id", 16).collect()
    words = {i: sum(r.words * r.times for r in drawn if r.doc_id == i) for i in texts if i != 5}
    assert words == {i: sum(len(r.text.split()) for r in rows if r.doc_id == i) for i in words}
    assert any(len(r.text.split()) > 32 for r in rows)


def test_shards_draw_sources_in_proportion_to_what_is_owed():
    slots, shards = [6000, 0, 3000, 1000], 10
    draws = mixing.draw_counts(slots, shards, seed=3)
    for source, wanted in enumerate(slots):
        runs = sorted((first, n) for _, s, first, n in draws if s == source)
        assert sum(n for _, n in runs) == wanted
        assert [first for first, _ in runs] == [sum(n for _, n in runs[:i]) for i in range(len(runs))]
    for shard in range(shards):
        counts = {s: n for sh, s, _, n in draws if sh == shard}
        assert sum(counts.values()) == 1000 and 500 < counts[0] < 700


def test_targets_stop_at_the_limit_and_pass_on_the_excess():
    sizes = {"b": 1000, None: 4000, "a": 100, "c": 3000}
    # 150% of 8,100 words by weights a 3, b 1, c 2, null 3: a stops at 200; the rest is shared 1 to 2 to 3.
    targets = {s.source: s.target for s in mixing.source_shares(sizes, (3, 1, 2), 1.5, 2, 1)}
    rest = 1.5 * 8100 - 200
    assert targets["a"] == 200
    assert targets["b"] == pytest.approx(rest / 6) and targets["c"] == pytest.approx(rest / 3) and targets[None] == pytest.approx(rest / 2)


def test_scores_match_counts_and_beat_single_words(spark):
    # Made-up sentences: each word has one likely successor.
    texts = [" ".join(f"k{(i + j) % 50}" for j in range(40)) for i in range(300)] + [None, "", "new"]
    given = [(i, t, i % 5 == 1) for i, t in enumerate(texts)]
    scored = language_model.score_texts(spark.createDataFrame(given, "doc_id long, text string, held boolean"), "held")
    words = [(t or "").encode().lower().split() + [b" "] for t in texts]
    counts = Counter(w for i, ws in enumerate(words) if i % 5 != 1 for w in ws)
    total = sum(counts.values())
    logs = {w: language_model.math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for ws in words for w in ws}
    for r in scored.collect():
        mine = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(mine), sum(w in counts for w in mine), total)
        assert r.base_score == pytest.approx(sum(logs[w] for w in mine))
        assert len(mine) < 40 or r.score > r.base_score


def test_count_filter_never_misses(spark):
    counts = spark.range(1, 2000).select(F.xxhash64("id").alias("hash"), F.col("id").alias("n"))
    counts = counts.withColumn("segment", F.shiftrightunsigned("hash", language_model.SEGMENT_SHIFT))
    kept = language_model.build_filter(counts, 2_000_000, 100_000)
    hashes = language_model.np.array([r.hash for r in counts.collect()]).view("uint64")
    ratio = kept.counts(hashes) / language_model.np.arange(1, 2000)
    assert ratio.min() > 0.8
    # Absent n-grams, each in the segment after that of a stored one.
    absent = hashes + language_model.np.uint64(1 << language_model.SEGMENT_SHIFT)
    assert language_model.np.mean(kept.counts(absent) > 0) < 0.03


def test_rare_words_stay_in_the_filter_of_a_large_corpus(spark):
    counts = spark.range(1, 2000).select(F.xxhash64("id").alias("hash"), F.lit(1).cast("long").alias("n"))
    counts = counts.withColumn("segment", F.shiftrightunsigned("hash", language_model.SEGMENT_SHIFT))
    hashes = language_model.np.array([r.hash for r in counts.collect()]).view("uint64")
    assert (language_model.build_filter(counts, 1 << 32, 100_000).counts(hashes) > 0).all()


def test_scores_of_several_passes_add_up(spark):
    texts = [" ".join(f"w{i * j % 97}" for j in range(40)) for i in range(60)] + [None, "", "new"]
    given = spark.createDataFrame([(i, t, i % 5 == 1) for i, t in enumerate(texts)], "doc_id long, text string, held boolean")
    whole = {r.doc_id: r for r in language_model.score_texts(given, "held").collect()}
    parts = language_model.score_texts(given, "held", most=350).collect()
    assert len(parts) == len(texts)
    for r in parts:
        assert r.score == pytest.approx(whole[r.doc_id].score, rel=1e-3)
        assert (r.n_known, r.base_score) == (whole[r.doc_id].n_known, pytest.approx(whole[r.doc_id].base_score))


def test_lookups_end_in_a_full_filter():
    np = language_model.np
    full = language_model.CountFilter(np.full(language_model.SEGMENTS * 8, 255, np.uint8), 1, 9)
    assert full.level_of(np.arange(5, dtype=np.uint64)).tolist() == [9] * 5


ODD_TEXTS = ["", "  ", "a  b   c", "x\n\n y \n\n\nz ", "It's I'LL", "ΑΣ ß é", "<|endoftext|> a<|startoftext|>b", "a\x1cb", "\n lead \n", "ab" * 300]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoders_give_the_ids_of_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    library.no_padding(), library.no_truncation()
    mine = bpe.PrefixEncoder(bpe.definition_of(path)) if name[0] == "w" else token_records.PieceIds(Tokenizer.from_file(path), 4)
    for text in [*ODD_TEXTS, PROSE]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(ids)}i", mine.encode(text))) == ids


def test_decoded_text_is_that_of_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    definition, library = bpe.definition_of(path), Tokenizer.from_file(path)
    given = spark.createDataFrame([(t,) for t in [*ODD_TEXTS, None]], "text string")
    encoded = given.withColumn("ids", bpe.encode(given.text, definition))
    for r in encoded.withColumn("back", bpe.decode(encoded.ids, definition)).collect():
        assert r.back == library.decode(r.ids, skip_special_tokens=False)


def test_token_records_round_trip(spark, docs, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    manifest = token_records.write_token_records(docs, f"file://{tmp_path}/out", path)
    found = {r.id: r for r in token_records.read_token_records(manifest, f"file://{tmp_path}/out").collect()}
    library, start = Tokenizer.from_file(path), 0
    for i in sorted(texts):
        ids = [*library.encode(texts[i], add_special_tokens=False).ids, 2]
        assert (found[i].start, found[i].n_tokens, bytes(found[i].ids)) == (start, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)


def test_damaged_record_is_reported(tmp_path):
    record = token_records.RecordFile(f"file://{tmp_path}", 2)
    record.add(1, b"abcd")
    record.close()
    path = tmp_path / f"{record.name}.rec"
    path.write_bytes(path.read_bytes().replace(b"abcd", b"abce"))
    with pytest.raises(ValueError, match="damaged"), open(path, "rb") as source:
        token_records._read_record(source, record.name, 2)


def test_personal_data_spans(spark):
    # Made-up addresses and numbers; none belongs to anyone.
    cases = {
        "é🎈 a@b.c_d@e.f x": "email:3:8,email:8:14",
        "1.2.3.4.5.6.7.8 and 1.2.3.999": "ip:0:7,ip:8:15",
        "card 4111 1111 1111 1111.": "card:5:24",
        "card 4111 1111 1111 1112.": "",
        "call +44 (20) 7946-0958.": "phone:5:23",
        "+1 2": "",
        "": "",
        None: "",
    }
    given = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = personal_data.find_personal_data(given).select("doc_id", personal_data._listed(F.col("base")).alias("spans"))
    assert [r.spans for r in found.orderBy("doc_id").collect()] == list(cases.values())


def plain_spans(text):
    """Spans of personal data by the plain patterns, one match after another."""
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    out = []
    for number, (kind, pattern) in enumerate(plain.items()):
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in m[0] if d in "0123456789"]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            if {
                "email": True,
                "ip": all(int(part) <= 255 for part in m[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }[kind]:
                out.append((m.start(), number, m.end()))
    return sorted(out)


def test_personal_data_matches_plain_patterns(spark):
    # Made-up strings of the characters that the patterns look for.
    rng = random.Random(5)
    pieces = ["1", "23", "4111111111111111", "255", "7", ".", ".", "-", " ", "  ", "+", "(", ")", "@", "a", "b.c", "é", "🎈", "\n", "_", "+49 30 1234567"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 60))) for _ in range(1500)]
    given = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(given).select("doc_id", "base").collect()
    assert len(found) == len(texts)
    for r in found:
        assert [tuple(s) for s in r.base] == plain_spans(texts[r.doc_id]), texts[r.doc_id]


def test_texts_with_very_many_spans_end_soon(spark):
    # Made-up addresses.
    n = 50_000
    given = spark.createDataFrame([(0, " ".join(f"to u{i}@a.org" for i in range(n)))], "doc_id long, text string")
    began = time.monotonic()
    (found,) = personal_data.find_personal_data(given).collect()
    assert len(found.base) == n and (found.base[-1].start, found.base[-1].end) == (len(given.first().text) - 12, len(given.first().text))
    assert time.monotonic() - began < 120


def test_contexts_of_any_length_reveal_identifiers(spark):
    # Made-up contact lines: a very long word or gap stands before the address.
    word = "x" * 300
    seeds = [f"Call {word}: {' ' * 200}name{i}@home.org" for i in range(3)]
    given = spark.createDataFrame(list(enumerate([*seeds, f"call {word}: name7(at)home"])), "doc_id long, text string")
    found = personal_data.find_personal_data(given).filter("size(revealed) > 0").collect()
    assert [r.doc_id for r in found] == [3]


def test_contexts_reveal_unknown_identifiers(spark):
    # Made-up contact lines.
    seeds = [f"Some plain words here. Contact mail: user{i}@site{i % 5}.org and more" for i in range(40)]
    hidden = [f"One with contact mail: user{i}(at)site and so on" for i in range(4)]
    plain = [f"there are {i} of them here" for i in range(50)]
    given = spark.createDataFrame(list(enumerate(seeds + hidden + plain)), "doc_id long, text string")
    found = personal_data.find_personal_data(given).filter("size(revealed) > 0").collect()
    assert sorted(r.doc_id for r in found) == [40, 41, 42, 43]
    assert all(r.revealed[0].start == 23 for r in found)


def test_rare_contexts_reveal_identifiers_beside_many_others(spark):
    # Made-up contact lines: one label leads to most addresses, another to four.
    common = [f"Write to mail: user{i}@site.org" for i in range(10_000)]
    rare = [f"Or by private box: name{i}@home.org" for i in range(4)] + ["Or by private box: name7(at)home"]
    given = spark.createDataFrame(list(enumerate(common + rare)), "doc_id long, text string")
    found = personal_data.find_personal_data(given).filter("size(revealed) > 0").collect()
    assert [r.doc_id for r in found] == [10_004]


def test_single_labels_reveal_identifiers(spark):
    # Made-up contact lines: the word before the label varies, is an identifier or is missing.
    seeds = [f"Name{i} Phone: +49 30 12345{i:03}" for i in range(20)]
    hidden = ["Email: a@b.org Phone: 030 1234567", "Phone: 030 7654321", "Berlin. Phone: 030 1111111"]
    given = spark.createDataFrame(list(enumerate(seeds + hidden)), "doc_id long, text string")
    found = personal_data.find_personal_data(given).filter("doc_id >= 20").orderBy("doc_id").collect()
    assert [[(s.start, s.end) for s in r.revealed] for r in found] == [[(22, 33)], [(7, 18)], [(15, 26)]]
