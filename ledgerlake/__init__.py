"""ledgerlake: company filings fundamentals on Spark.

Parses nested XBRL company-facts documents, lands them as bronze tables,
maps reporting tags onto standard concepts, resolves restatements to one
value per issuer and period, and derives the annual fundamentals mart with
screening, peer comparison and data-quality checks on top.

Every public function takes and returns DataFrames; only the ``sinks`` and
``plans`` modules write anything.
"""

__version__ = "0.1.0"
