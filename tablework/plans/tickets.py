"""Ticket tracker jobs: current ticket state, report lists and counts.

The export has one row per ticket version. The current version of a ticket is the one
with the latest ``modified_at`` (NULL earliest); ties go to the greater state, then the
greater title, in binary text order. It is picked with one ``max(struct)`` aggregation
per ticket, combined per task before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.functions.dates import filter_since_week_cutoff, filter_trailing_months
from tablework.functions.text import clean_people
from tablework.operators.relational import latest_per_key
from tablework.operators.stats import count_by_category, count_by_month
from tablework.session import new_scratch_dir, read_table
from tablework.sources.current_table import CurrentTable

# Columns that decide the current version of a ticket, most significant first.
TICKET_ORDER = ["modified_at", "state", "title"]

# Report settings: the component and version a team reports on, the link prefix of the
# ID column, the widths of the printed-object prefixes, and the constant columns.
REPORT_COMPONENT = "data ops"
REPORT_VERSION = "MR"
LINK_PREFIX = "<ticket://problem/"
PERSON_PREFIX_LEN = 19
GROUP_PREFIX_LEN = 38
CONSTANT_COLUMNS = {"TicketType": "MR", "Platform": "TD", "TypeOfRequest": "Ad-hoc",
                    "Complexity": "Medium", "Remarks": ""}

REPORT_COLUMNS = ["ID", "TicketType", "Title", "Createdate", "Enddate", "Priority", "Assignee",
                  "Event", "Platform", "TypeOfRequest", "Complexity", "Remarks"]


def current_tickets(tickets: DataFrame) -> DataFrame:
    """One row per ticket: its current version; exact copies collapse."""
    return latest_per_key(tickets, ["ticket_id"], TICKET_ORDER)


def _tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tickets")


def ticket_current_state(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Upsert ticket versions into a current-ticket table keyed by ticket id."""
    root = table_root or new_scratch_dir(spark, "ticket_current_state")
    table = CurrentTable(spark, root, keys=["ticket_id"], order=TICKET_ORDER)
    return table.merge(_tickets(spark, tables_dir))


def event_group_name(c: str | Column, prefix_len: int = GROUP_PREFIX_LEN) -> Column:
    """Group name inside a printed group object; empty when NULL or ``None``."""
    col = F.col(c) if isinstance(c, str) else c
    inner = F.substring(col, F.lit(prefix_len + 1), F.greatest(F.length(col) - F.lit(prefix_len + 1), F.lit(0)))
    return F.when(col.isNull() | (col == "None"), F.lit("")).otherwise(inner)


def team_tickets(current: DataFrame, component: str = REPORT_COMPONENT,
                 version: str = REPORT_VERSION) -> DataFrame:
    """Current tickets of one component (trimmed, case-folded) and component version."""
    return current.where((F.lower(F.trim(F.col("component"))) == component)
                         & (F.col("component_version") == version))


def report_rows(df: DataFrame, end_date: Column, link_prefix: str = LINK_PREFIX,
                person_prefix_len: int = PERSON_PREFIX_LEN,
                group_prefix_len: int = GROUP_PREFIX_LEN) -> DataFrame:
    """The twelve report columns, sorted by ID as text.

    ``link_prefix`` starts the ID; the prefix lengths are the widths of the printed person
    and group objects' leading text.
    """
    ident = F.concat(F.lit(link_prefix), F.col("ticket_id").cast("string"), F.lit("> "), F.col("title"))
    out = df.select(
        ident.alias("ID"),
        F.lit(CONSTANT_COLUMNS["TicketType"]).alias("TicketType"),
        F.col("title").alias("Title"),
        F.date_format(F.col("created_at"), "yyyy-MM-dd").alias("Createdate"),
        end_date.alias("Enddate"),
        F.col("priority").alias("Priority"),
        clean_people("owner", "resolver", person_prefix_len).alias("Assignee"),
        event_group_name("event_group", group_prefix_len).alias("Event"),
        F.lit(CONSTANT_COLUMNS["Platform"]).alias("Platform"),
        F.lit(CONSTANT_COLUMNS["TypeOfRequest"]).alias("TypeOfRequest"),
        F.lit(CONSTANT_COLUMNS["Complexity"]).alias("Complexity"),
        F.lit(CONSTANT_COLUMNS["Remarks"]).alias("Remarks"),
    )
    return out.select(*REPORT_COLUMNS).orderBy("ID")


def _state_is(state: str) -> Column:
    return F.lower(F.trim(F.col("state"))) == state


def ticket_open_report(spark: SparkSession, tables_dir: str, open_state: str = "analyze") -> DataFrame:
    """Report of the team's tickets still in analysis; open tickets have no end date."""
    current = team_tickets(current_tickets(_tickets(spark, tables_dir)))
    return report_rows(current.where(_state_is(open_state)), F.lit(None).cast("string"))


def ticket_verify_weekly_report(spark: SparkSession, tables_dir: str,
                                as_of: str | _dt.date = "2026-07-01", state: str = "verify",
                                days_back: int = 2) -> DataFrame:
    """Report of the team's tickets in verification whose end date (last modification)
    falls on or after the Monday of ``as_of``'s week minus ``days_back`` days."""
    current = team_tickets(current_tickets(_tickets(spark, tables_dir))).where(_state_is(state))
    dated = current.withColumn("__end", F.to_date("modified_at"))
    recent = filter_since_week_cutoff(dated, "__end", as_of, days_back)
    return report_rows(recent, F.date_format(F.col("__end"), "yyyy-MM-dd"))


def _recent_team_tickets(spark: SparkSession, tables_dir: str, as_of, months: int) -> DataFrame:
    current = team_tickets(current_tickets(_tickets(spark, tables_dir)))
    dated = current.withColumn("__created", F.to_date("created_at"))
    return filter_trailing_months(dated, "__created", as_of, months)


def ticket_six_month_by_month(spark: SparkSession, tables_dir: str,
                              as_of: str | _dt.date = "2026-09-02", months: int = 6) -> DataFrame:
    """The team's tickets created in the last ``months`` calendar months, per month number
    of the creation date (different years merge)."""
    recent = _recent_team_tickets(spark, tables_dir, as_of, months)
    counted = count_by_month(recent, "__created", name="month")
    return counted.select(F.col("month").cast("int"), F.col("count").alias("tickets"))


def ticket_counts_by_group(spark: SparkSession, tables_dir: str,
                           as_of: str | _dt.date = "2026-09-02", months: int = 6) -> DataFrame:
    """The team's tickets created in the last ``months`` months per business event group."""
    recent = _recent_team_tickets(spark, tables_dir, as_of, months)
    return (recent.groupBy(event_group_name("event_group").alias("Event"))
            .agg(F.count(F.lit(1)).alias("tickets")))


def ticket_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The team's current tickets with a last-modified date, per trimmed, case-folded state."""
    current = team_tickets(current_tickets(_tickets(spark, tables_dir)))
    states = current.select(F.lower(F.trim("state")).alias("state"), "modified_at")
    return count_by_category(states, "state", "modified_at").select(
        "state", F.col("count").alias("tickets"))


# DuckDB statements of the ticket jobs, sharing the current-version rule.
_CURRENT_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_id
      ORDER BY modified_at DESC NULLS LAST, state DESC, title DESC) AS rn FROM tickets)
  WHERE rn = 1),
team AS (SELECT * FROM cur WHERE lower(trim(component)) = 'data ops' AND component_version = 'MR'),
named AS (
  SELECT *,
    CASE WHEN owner IS NULL OR owner IN ('', 'None') OR length(owner) <= 20 THEN NULL
         ELSE substr(owner, 20, length(owner) - 20) END AS owner_name,
    CASE WHEN resolver IS NULL OR resolver IN ('', 'None') OR length(resolver) <= 20 THEN NULL
         ELSE substr(resolver, 20, length(resolver) - 20) END AS resolver_name,
    CASE WHEN event_group IS NULL OR event_group = 'None' THEN ''
         ELSE substr(event_group, 39, greatest(length(event_group) - 39, 0)) END AS event_name
  FROM team)
"""

_REPORT_SELECT = """
SELECT '<ticket://problem/' || ticket_id || '> ' || title AS ID, 'MR' AS TicketType, title AS Title,
       strftime(created_at, '%Y-%m-%d') AS Createdate, {end} AS Enddate, priority AS Priority,
       concat_ws(',', owner_name, resolver_name) AS Assignee, event_name AS Event,
       'TD' AS Platform, 'Ad-hoc' AS TypeOfRequest, 'Medium' AS Complexity, '' AS Remarks
FROM named
"""

TICKET_OPEN_REPORT_SQL = _CURRENT_SQL + _REPORT_SELECT.format(end="NULL::VARCHAR") + \
    "WHERE lower(trim(state)) = 'analyze'"

TICKET_VERIFY_WEEKLY_REPORT_SQL = _CURRENT_SQL + _REPORT_SELECT.format(
    end="strftime(modified_at, '%Y-%m-%d')") + \
    "WHERE lower(trim(state)) = 'verify' AND CAST(modified_at AS DATE) >= DATE '2026-06-27'"

TICKET_SIX_MONTH_BY_MONTH_SQL = _CURRENT_SQL + """
SELECT month(CAST(created_at AS DATE))::INTEGER AS month, count(*) AS tickets FROM named
WHERE CAST(created_at AS DATE) > DATE '2026-03-02' GROUP BY 1
"""

TICKET_STATE_COUNTS_SQL = _CURRENT_SQL + """
SELECT lower(trim(state)) AS state, count(modified_at) AS tickets FROM named GROUP BY 1
"""

TICKET_COUNTS_BY_GROUP_SQL = _CURRENT_SQL + """
SELECT event_name AS Event, count(*) AS tickets FROM named
WHERE CAST(created_at AS DATE) > DATE '2026-03-02' GROUP BY 1
"""

TICKET_CURRENT_STATE_SQL = """
SELECT ticket_id, title, component, component_version, state, created_at, modified_at, priority,
       event_group, owner, resolver FROM (
  SELECT *, row_number() OVER (PARTITION BY ticket_id
    ORDER BY modified_at DESC NULLS LAST, state DESC, title DESC, component DESC,
             component_version DESC, created_at DESC NULLS LAST, priority DESC NULLS LAST,
             event_group DESC NULLS LAST, owner DESC NULLS LAST, resolver DESC NULLS LAST) AS rn
  FROM tickets) WHERE rn = 1
"""


def ticket_cycle_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of closing, median and 90th percentile of days from creation to the last
    change of the team's closed tickets. Both are exact, interpolated between neighbours."""
    closed = team_tickets(current_tickets(_tickets(spark, tables_dir))).where(
        _state_is("closed") & F.col("modified_at").isNotNull())
    days = F.date_diff(F.to_date("modified_at"), F.to_date("created_at"))
    return (closed.select(F.trunc(F.to_date("modified_at"), "month").alias("closed_month"), days.alias("days"))
            .groupBy("closed_month")
            .agg(F.count(F.lit(1)).alias("tickets"), F.percentile("days", 0.5).alias("median_days"),
                 F.percentile("days", 0.9).alias("p90_days")))


TICKET_CYCLE_DAYS_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id
      ORDER BY modified_at DESC NULLS LAST, state DESC, title DESC) AS rn FROM tickets) WHERE rn = 1
    AND lower(trim(component)) = 'data ops' AND component_version = 'MR' AND lower(trim(state)) = 'closed'
    AND modified_at IS NOT NULL)
SELECT date_trunc('month', modified_at)::DATE AS closed_month, count(*) AS tickets,
       quantile_cont(modified_at::DATE - created_at::DATE, 0.5) AS median_days,
       quantile_cont(modified_at::DATE - created_at::DATE, 0.9) AS p90_days
FROM c GROUP BY 1
"""


def ticket_daily_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The team's open tickets at the end of each day, by state.

    Each ticket is reduced to its last version of a day, which holds until the day of the next
    one. Only the days on which a state gains or loses tickets are counted; the running sum of
    these changes then stands for all days up to the next change.
    """
    since = F.coalesce("modified_at", "created_at")
    versions = (_tickets(spark, tables_dir).where(since.isNotNull())
                .groupBy("ticket_id", F.to_date(since).alias("day"))
                .agg(F.max(F.struct(since.alias("since"), "state", "title", "component", "component_version")).alias("v")))
    last = versions.agg(F.max("day").alias("__last"))
    held = versions.select("day", "v.*", F.lead("day").over(Window.partitionBy("ticket_id").orderBy("day")).alias("until"))
    held = team_tickets(held).withColumn("state", F.lower(F.trim("state"))).where("state <> 'closed'")
    changes = (held.select("state", F.explode(F.array(F.struct("day", F.lit(1).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n")))).alias("c"))
               .where("c.day is not null").groupBy("state", "c.day").agg(F.sum("c.n").alias("n")))
    by_day = Window.partitionBy("state").orderBy("day")
    running = changes.select("state", "day", F.sum("n").over(by_day).alias("tickets"), F.lead("day").over(by_day).alias("until"))
    # The last day of the whole table is a single row.
    running = running.where("tickets > 0").crossJoin(F.broadcast(last))
    days = F.sequence("day", F.coalesce(F.date_sub("until", 1), "__last"))
    return running.select(F.explode(days).alias("day"), "state", "tickets")


TICKET_DAILY_BACKLOG_SQL = """
WITH v AS (SELECT *, coalesce(modified_at, created_at) AS since FROM tickets),
d AS (SELECT unnest(generate_series(min(since)::DATE::TIMESTAMP, max(since)::DATE::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM v),
t AS (SELECT d.day, v.*, row_number() OVER (PARTITION BY d.day, ticket_id ORDER BY since DESC, state DESC, title DESC) AS rn
      FROM d JOIN v ON v.since < d.day + 1)
SELECT day, lower(trim(state)) AS state, count(*) AS tickets FROM t
WHERE rn = 1 AND lower(trim(component)) = 'data ops' AND component_version = 'MR' AND lower(trim(state)) <> 'closed'
GROUP BY 1, 2
"""
