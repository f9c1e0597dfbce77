"""chorus: a Spark-native catalogue builder for acoustic biodiversity monitoring.

Raw per-project detection tables and their side files are cleaned, gated by
conservation category, deduplicated, rolled up to spot / spot x species / daily
grain, enriched with coordinates, migration verdicts, soundscape indices, audio
snippets and analysis jobs, and published as a per-project Parquet catalogue.
Catalogue questions (species search, spot ranking, date windows, recording
pages, threatened spots) are answered as DataFrame queries.

Entry points:

* :class:`chorus.plans.catalogue.Catalogue` -- every derived table of one pass,
  built lazily from the raw tables of an input folder.
* :mod:`chorus.plans.queries` -- one function per named catalogue question.
* :mod:`chorus.plans.publish` -- publishing, pruning, dry runs and change reports.
* :mod:`chorus.streaming` -- incremental indexing with Structured Streaming.
"""

from chorus.plans.catalogue import Catalogue
from chorus.session import build_session

__all__ = ["Catalogue", "build_session"]
