"""rsvpflow: analytics over a log of event RSVPs, written against Spark's DataFrame and
Structured Streaming APIs.

Layers:

* ``sources``   read the RSVP log (Kafka or files), captured feed lines, the states dimension and
  stored report documents; publish records and documents back out.
* ``functions`` column expressions: strict JSON checks, UTF-8 decoding, RSVP and event times,
  topic lists, report documents.
* ``operators`` DataFrame -> DataFrame steps: parsing, projections, window filters, the states
  join, aggregations, latest-row-per-key tables, lookups and the snapshot merge.
* ``plans``     whole batch jobs: the three hourly reports, their JSON documents, the backfill,
  report history, and the named jobs that read a folder of tables.
* ``streaming`` the same work on unbounded input: keyed-table upserts, log and feed relays,
  hourly windows and report documents, each checkpointed and safe to replay.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
