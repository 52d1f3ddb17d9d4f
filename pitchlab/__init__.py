"""pitchlab: pitch-by-pitch hitter analytics on Spark.

Loads tracker pitch logs, keeps the latest version of every pitch, enriches
each pitch with its game date, at-bat key, zones and decision value, and
builds the hitter reports (batted-ball, plate-discipline and location tables,
leaderboards, splits, chart point sets and location densities) for every
hitter, team and season at once.

Sub-packages:

* ``sources``   -- reading the pitch log, the team dimension and raw export files
* ``functions`` -- Column expressions: date parsing, zones, labels, metrics
* ``operators`` -- DataFrame transformations: dedup/upsert, enrichment,
  scoring, grouped summaries, densities
* ``plans``     -- named jobs that read a table folder and return a report
* ``streaming`` -- Structured Streaming jobs that keep tables current
"""

__version__ = "0.1.0"
