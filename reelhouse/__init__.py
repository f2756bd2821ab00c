"""reelhouse: a Spark-native medallion warehouse for a movie-catalogue feed.

Snapshot files of the catalogue arrive several times a day.  The package turns
them into an analytics-ready warehouse in three layers:

* raw    - every file as text, validated by a declarative rule suite and kept
           per capture day and batch (``reelhouse.plans.raw``);
* silver - the newest file rows per movie id of one capture day, with missing
           tokens nulled and types coerced, plus a profile
           (``reelhouse.plans.silver``);
* gold   - dimensions with stable surrogate keys, bridge tables, an upserted
           movie table and a star schema, published all or nothing
           (``reelhouse.plans.gold``).

Dashboard and report queries run on the gold tables
(``reelhouse.plans.analytics``).  Every operator is a function from DataFrames
to a DataFrame built from Spark's own expressions, so Catalyst can prune,
push down and plan it.
"""

__version__ = "0.1.0"
