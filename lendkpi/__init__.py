"""Lending-portfolio KPIs on Spark.

Subpackages: `sources` (reading and parsing tables), `functions` (shared
column expressions), `operators` (DataFrame-to-DataFrame KPI and check
logic), `plans` (named KPI sets, summaries, the report and table-writing
jobs, and ready-to-run queries in `plans.runs`) and `streaming`
(restartable incremental jobs).
"""

__version__ = "0.1.0"
