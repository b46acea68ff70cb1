"""freshet: dataset-freshness evidence as Spark jobs.

For every dataset in a catalog, freshet works out when its source was last
refreshed and records the evidence.  Every step is a DataFrame-to-DataFrame
job: catalogs and graphs become entity tables, stored HTTP exchanges, page
snapshots, data files and model answers become date candidates, and tier
priority, URL fallback and resume are joins and aggregates.  The clock is an
explicit ``as_of`` argument, so a run can be replayed offline.
"""

import datetime as _dt

#: Default evaluation date used when a job is not given one.
DEFAULT_AS_OF = _dt.date(2026, 7, 10)

__all__ = ["DEFAULT_AS_OF"]
