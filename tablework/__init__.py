"""tablework: batch ETL and reporting operators built on the Spark DataFrame API.

Subpackages:

* ``sources``   - readers and writers: Parquet date partitions, CSV, text files,
                  workbooks, JDBC, scratch tables, reports and current-state tables.
* ``operators`` - DataFrame -> DataFrame operators: projections, filters, joins,
                  counts, histograms, interval merging, latest-version selection.
* ``functions`` - Column -> Column expressions: text clean-up, camel-case split,
                  padding, literal replacement, local time, JSON payloads.
* ``plans``     - jobs composed from the above: step pipelines, SQL reports and
                  loads, backfills, store-event, catalog, usage, ticket, text and
                  calendar reports.
* ``streaming`` - Structured Streaming loads of arriving event drops and ticket
                  versions.

Every function takes its session, paths and "today" as arguments; nothing is
global, and nothing gathers a whole table onto the driver.
"""

__version__ = "0.1.0"
