"""Email channel: completed national email tasks, working-day service levels and routing to offices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start, sla_flag, working_days
from ..functions.text import map_lookup
from ..operators.joins import PART_FANOUT, broadcast_if_small, explode_parts
from ..sources.delimited import write_delimited
from ..sources.tables import Tables
from .phone import office_keys, per_office_row
from .rules import DEFAULT_RULES, Rules


def with_working_days(tasks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add created_date, closed_date, working_days and the two service-level flags."""
    return (tasks.withColumn("created_date", F.to_date("created_at"))
            .withColumn("closed_date", F.to_date("closed_at"))
            .withColumn("working_days", working_days("created_date", "closed_date"))
            .withColumn("within_4", sla_flag("working_days", rules.sla_long_days))
            .withColumn("within_2", sla_flag("working_days", rules.sla_short_days)))


def task_working_days(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return with_working_days(t.tasks).select("id", "created_date", "closed_date", "working_days",
                                             "within_4", "within_2")


def email_tasks(tasks: DataFrame, task_lists: DataFrame, rules: Rules = DEFAULT_RULES,
                completed_only: bool = True) -> DataFrame:
    """Tasks on the national email list (title compared exactly), optionally completed ones only."""
    lists = broadcast_if_small(task_lists.where(F.col("title") == F.lit(rules.email_list_title))
                               .select(F.col("id").alias("_list_id")), bound=task_lists)
    out = tasks.join(lists, tasks["task_list_id"] == F.col("_list_id")).drop("_list_id")
    if completed_only:
        out = out.where(F.col("task_status") == F.lit(rules.completed_status))
    return out


def enrich_tasks(tasks: DataFrame, users: DataFrame, locations: DataFrame) -> DataFrame:
    """Follow assignee -> location -> parent location; every link is a left join keeping the task.

    Adds user_found, location_id, location_found, name, office_group_id, parent_found, member_number.
    The location table is a fixed-size dimension and is broadcast after a size check; users are left
    to the planner, with adaptive skew handling for the shared inbox account.
    """
    u = users.select(F.col("id").alias("_user_id"), F.col("location_id"))
    loc = broadcast_if_small(locations.select(F.col("id").alias("_loc_id"), F.col("name"),
                                              F.col("office_group_id")), bound=locations)
    parent = broadcast_if_small(locations.select(F.col("id").alias("_parent_id"),
                                                 F.col("member_number")), bound=locations)
    return (tasks.join(u, tasks["user_id"] == u["_user_id"], "left")
            .join(loc, F.col("location_id") == F.col("_loc_id"), "left")
            .join(parent, F.col("office_group_id") == F.col("_parent_id"), "left")
            .withColumn("user_found", F.col("_user_id").isNotNull())
            .withColumn("location_found", F.col("_loc_id").isNotNull())
            .withColumn("parent_found", F.col("_parent_id").isNotNull())
            .drop("_user_id", "_loc_id", "_parent_id"))


def closed_email_rows(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed national email tasks with office links and service-level flags, one row per task."""
    return with_working_days(enrich_tasks(email_tasks(t.tasks, t.task_lists, rules), t.users, t.locations), rules)


def email_sla_extract(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Row-level extract: one row per completed email task that reaches a real parent office number."""
    rows = closed_email_rows(Tables(spark, tables), rules)
    return (rows.select(F.lit(1).alias("number_of_emails"),
                        F.col("within_4").alias("responses_under_4_days"),
                        F.col("within_2").alias("responses_under_2_days"),
                        "closed_date", "member_number")
            .where(F.col("closed_date").isNotNull() & F.col("member_number").isNotNull()
                   & (F.col("member_number") != F.lit("0"))))


def email_daily(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per closing date, assignee office name and parent number: tasks and service-level sums.

    Task ids are unique and every join is on a unique dimension key, so counting rows counts distinct
    tasks without a distinct aggregation.
    """
    return (closed_email_rows(t, rules).groupBy("closed_date", "name", "member_number")
            .agg(F.count("id").alias("number_of_emails"),
                 F.sum("within_4").cast("long").alias("responses_under_4_days"),
                 F.sum("within_2").cast("long").alias("responses_under_2_days")))


def email_sla_daily(spark: SparkSession, tables: str) -> DataFrame:
    return email_daily(Tables(spark, tables))


def location_routes(locations: DataFrame) -> DataFrame:
    """(name, member_number): every location's name with the number of its parent, as tasks reach them."""
    parents = locations.select(F.col("id").alias("_parent_id"), "member_number")
    return (locations.select("name", "office_group_id").join(parents, F.col("office_group_id") == F.col("_parent_id"), "left")
            .select("name", "member_number"))


def email_routes(offices: DataFrame, groups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(lca, member_number, name, route_number, route): which of the groups (name, member_number) feed each office.

    Offices with a '-' in their number are routed by a team name contained in the assignee's
    location name (only the configured teams); all others by exact equality with a number part.
    """
    keys = office_keys(offices)
    teams = (keys.where(F.col("member_number").contains("-"))
             .withColumn("_team", map_lookup(F.col("member_number"), rules.email_team_names))
             .where(F.col("_team").isNotNull()))
    pairs = groups.select("name", F.col("member_number").alias("route_number")).distinct()
    by_name = (pairs.where(F.col("name").isNotNull())
               .join(broadcast_if_small(teams, bound=offices), F.col("name").contains(F.col("_team")))
               .select("lca", "member_number", "name", "route_number", F.lit("name").alias("route")))
    parts = broadcast_if_small(explode_parts(keys.where(~F.col("member_number").contains("-")), "member_number"),
                               bound=offices, fanout=PART_FANOUT)
    by_number = (pairs.join(parts, F.col("route_number") == F.col("part"))
                 .select("lca", "member_number", "name", "route_number", F.lit("number").alias("route")))
    return by_name.unionByName(by_number)


def email_sums(offices: DataFrame, daily: DataFrame, locations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per closed_date and distinct office: emails and the two service-level sums over routed groups."""
    routes = email_routes(offices, location_routes(locations), rules)
    d = daily.withColumnRenamed("member_number", "route_number")
    joined = d.join(routes, d["route_number"].eqNullSafe(routes["route_number"])
                    & d["name"].eqNullSafe(routes["name"]))
    return (joined.groupBy("closed_date", routes["lca"], routes["member_number"])
            .agg(F.sum("number_of_emails").cast("long").alias("no_of_emails"),
                 F.sum("responses_under_4_days").cast("long").alias("responded_in_four_days"),
                 F.sum("responses_under_2_days").cast("long").alias("responded_in_two_days")))


def email_metrics_by_office(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return per_office_row(email_sums(t.offices, email_daily(t), t.locations), t.offices).select(
        "closed_date", "lca", "member_number", "no_of_emails", "responded_in_four_days", "responded_in_two_days")


def email_route_bridge(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return (email_routes(t.offices, email_daily(t))
            .select(F.col("member_number").alias("office_number"), "name",
                    F.col("route_number").alias("member_number"), "route").distinct())


def email_unrouted_tasks(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed email tasks whose parent number is missing or the placeholder '0', with the first reason."""
    rows = closed_email_rows(Tables(spark, tables), rules)
    reason = (F.when(F.col("user_id").isNull() | ~F.col("user_found"), F.lit("no_assignee"))
              .when(F.col("location_id").isNull() | ~F.col("location_found"), F.lit("no_location"))
              .when(F.col("office_group_id").isNull() | ~F.col("parent_found"), F.lit("no_parent"))
              .when(F.col("member_number").isNull(), F.lit("no_number"))
              .otherwise(F.lit("placeholder")))
    return (rows.where(F.col("member_number").isNull() | (F.col("member_number") == F.lit("0")))
            .select("id", "closed_date", reason.alias("reason")))


def email_open_backlog(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES,
                       first_month_end: dt.date = dt.date(2023, 1, 31),
                       last_month_end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Month-end counts of open national email tasks per parent office number.

    Each task expands only to the month-ends at which it is open (usually none or one), instead of
    crossing every task with every month-end.
    """
    t = Tables(spark, tables)
    tasks = enrich_tasks(email_tasks(t.tasks, t.task_lists, rules, completed_only=False), t.users, t.locations)
    lo = first_month_end.year * 12 + first_month_end.month - 1
    hi = last_month_end.year * 12 + last_month_end.month - 1

    def month_index(d):
        return F.year(d) * 12 + F.month(d) - 1

    created = F.to_date("created_at")
    closed = F.to_date("closed_at")
    # Open at month-end m when created <= m < closed: from the created month's end to the month-end
    # before the closing date (the one before it when the task closes on a month-end itself).
    first = F.greatest(month_index(created), F.lit(lo))
    last = F.least(F.coalesce(month_index(closed) - 1, F.lit(hi)), F.lit(hi))
    open_rows = (tasks.where(F.col("created_at").isNotNull())
                 .select("member_number", created.alias("created_date"), first.alias("_a"), last.alias("_b"))
                 .where(F.col("_a") <= F.col("_b"))
                 .select("member_number", "created_date",
                         F.explode(F.sequence(F.col("_a"), F.col("_b"))).alias("_m")))
    month_end = F.last_day(F.make_date((F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int"), F.lit(1)))
    return (open_rows.groupBy(month_end.alias("month_end"), "member_number")
            .agg(F.count(F.lit(1)).alias("open_tasks"), F.min("created_date").alias("oldest_created")))


def email_working_days_histogram(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed email tasks per closing month and working-day bucket clipped to -1..10."""
    t = Tables(spark, tables)
    rows = with_working_days(email_tasks(t.tasks, t.task_lists, rules), rules)
    bucket = F.least(F.greatest(F.col("working_days"), F.lit(-1)), F.lit(10)).cast("int")
    return (rows.where(F.col("closed_date").isNotNull() & F.col("working_days").isNotNull())
            .groupBy(month_start("closed_date").alias("month"), bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("tasks")))


def task_status_by_list(spark: SparkSession, tables: str) -> DataFrame:
    """Task counts per list title and status exactly as stored, exposing data-entry variants."""
    t = Tables(spark, tables)
    lists = broadcast_if_small(t.task_lists.select(F.col("id").alias("_list_id"), "title"), bound=t.task_lists)
    return (t.tasks.join(lists, F.col("task_list_id") == F.col("_list_id"), "left")
            .groupBy("title", "task_status")
            .agg(F.count(F.lit(1)).alias("tasks"), F.count("closed_at").alias("closed")))


def email_sla_by_assignee_location(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly service levels per assignee location (teams included), before routing to parent offices."""
    rows = closed_email_rows(Tables(spark, tables), rules).where(F.col("closed_date").isNotNull())
    return (rows.groupBy(month_start("closed_date").alias("month"), "name", "member_number")
            .agg(F.count(F.lit(1)).alias("emails"), F.avg("within_4").alias("rate_4"), F.avg("within_2").alias("rate_2"),
                 F.avg("working_days").alias("mean_working_days")))


def run_email_sla_extract(spark: SparkSession, tables: str, out_path: str, rules: Rules = DEFAULT_RULES) -> None:
    """Batch job: overwrite a comma-separated extract, with a header, of completed email tasks."""
    write_delimited(email_sla_extract(spark, tables, rules), out_path, sep=",")


def closing_curve(tasks: DataFrame, group: str) -> DataFrame:
    """The share of tasks still open after each number of working days, tasks that are open yet included.

    ``tasks`` has the group's column, working_days and ended (whether the task was closed then, or only seen as open until
    then). A task counts as at risk up to its last known day; the shares are products over the days on which tasks ended.
    """
    counts = tasks.groupBy(group, "working_days").agg(F.count(F.lit(1)).alias("_n"), F.count_if("ended").alias("closed"))
    later = Window.partitionBy(group).orderBy(F.desc("working_days"))
    so_far = Window.partitionBy(group).orderBy("working_days")
    left = F.col("at_risk") - F.col("closed")
    # A product as a sum of logarithms, which has none once nothing is left.
    share = F.when(F.min(left).over(so_far) > 0, F.exp(F.sum(F.log(F.when(left > 0, left / F.col("at_risk")))).over(so_far))).otherwise(0.0)
    return (counts.withColumn("at_risk", F.sum("_n").over(later)).where("closed > 0")
            .select(group, "working_days", "at_risk", "closed", share.alias("still_open")))


def email_closing_curve(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How long emails take to close per parent office number, as seen on the last day of the reporting period."""
    t = Tables(spark, tables)
    rows = enrich_tasks(email_tasks(t.tasks, t.task_lists, rules, completed_only=False), t.users, t.locations)
    created, closed, last = F.to_date("created_at"), F.to_date("closed_at"), F.lit(rules.last_day)
    rows = (rows.where((created <= last) & (closed.isNull() | (closed >= created)))
            .select("member_number", created.alias("created"), F.coalesce(closed <= last, F.lit(False)).alias("ended"), F.least(closed, last).alias("until")))
    return closing_curve(rows.select("member_number", "ended", F.greatest(working_days("created", "until"), F.lit(0)).alias("working_days")), "member_number")
