"""Structured Streaming upkeep of the collection and live counts.

Landed export files are read as a file stream. Jobs keep their progress in a
checkpoint folder, so a restart neither loses nor repeats rows:

* ``late_arrival_query``: flags late rows (stateless, exactly-once file sink);
* ``topic_alert_query``: one alert for each saved topic and article when the
  article's first version on the topic lands;
* ``collection_update_query``: validates, cleans and upserts rows into the
  collection, rewriting only the months each micro-batch touches;
* ``daily_section_count_query`` and ``term_count_query``: counts over the
  winning version of each article, kept per article id in the state store,
  retracting the counts of a version when a newer one lands; the count
  tables are rewritten only for the months a micro-batch touches.
"""
