"""strata: batch and streaming analytics on Spark for three kinds of data work.

* Bibliography dumps: parse large XML dumps (cut into chunks) into de-duplicated
  article, inproceedings and authorship tables, load them into stored tables
  without ever rewriting a stored row, and report on authors and venues.
* Link graphs: parse adjacency text, report pages without in- or outlinks,
  degrees, and PageRank (fixed rounds, resumable, or run to convergence).
* Movie ratings: label rating documents, produce the rating reports, profile and
  validate the documents, stream counts, and learn a rating predictor.

Every job is a composition of DataFrame operations; see ``strata.plans`` for the
jobs that read a folder of tables and ``strata.streaming`` for streaming jobs.
"""

from strata.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
