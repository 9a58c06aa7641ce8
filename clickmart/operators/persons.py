"""Persons behind ids: all accounts, cookies and devices that events link, however indirectly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.identity import is_missing
from clickmart.functions.stats import two_proportion_ztest
from clickmart.operators.components import component_roots
from clickmart.operators.experiment_mart import kept_pairs, visitor_pairs, window_rows
from clickmart.operators.registry import small

#: Ids of different kinds never match, as their nodes start differently.
ID_KINDS = {"user_id": "user:", "cookie_id": "cookie:", "fingerprint_id": "device:"}


def _nodes(*columns: str) -> list[Column]:
    return [F.when(~is_missing(c), F.concat(F.lit(ID_KINDS[c]), F.col(c))) for c in columns]


def person_roots(events: DataFrame) -> DataFrame:
    """(node, root): the person, named by its least node, of every id that isn't that node."""
    present = F.array_compact(F.array(*_nodes(*ID_KINDS)))
    ids = events.select(*ID_KINDS).distinct().select(present.alias("ids")).where(F.size("ids") > 1)
    return component_roots(ids.select(F.col("ids")[0].alias("a"), F.explode(F.slice("ids", 2, 2)).alias("b")).distinct())


def person_level_readout(events: DataFrame, experiments: DataFrame, assignments: DataFrame, mart: DataFrame) -> DataFrame:
    """The test of the primary metric with persons as units.

    People who clear cookies or change devices can see both arms. Such mixed persons are counted
    and left out; the others are tested by the arm that they saw. Events are reduced to pairs of
    account and cookie before they meet arms and persons.
    """
    seen = kept_pairs(visitor_pairs(window_rows(events, experiments)), experiments, assignments)
    seen = seen.select("experiment_id", "experiment_group", "n_clicks", "n_contacts", F.coalesce(*_nodes("user_id", "cookie_id")).alias("node"))
    seen = seen.join(person_roots(events), "node", "left").withColumn("person", F.coalesce("root", "node"))
    persons = seen.groupBy("experiment_id", "person").agg(
        F.min("experiment_group").alias("arm"), (F.min("experiment_group") != F.max("experiment_group")).alias("mixed"),
        (F.sum("n_clicks") > 0).alias("had_click"), (F.sum("n_contacts") > 0).alias("had_contact"))
    persons = persons.join(small(experiments.select("experiment_id", "arms", "primary_metric")), "experiment_id")
    success = F.when(F.col("primary_metric") == "had_click", F.col("had_click")).when(F.col("primary_metric") == "had_contact", F.col("had_contact"))
    of = {arm: ~F.col("mixed") & (F.col("arm") == F.try_element_at("arms", F.lit(n))) for n, arm in ((1, "c"), (2, "t"))}
    counts = persons.groupBy("experiment_id").agg(
        F.count("*").alias("n_persons"), F.count_if("mixed").alias("n_mixed"), *[F.count_if(x).alias(f"n_{a}") for a, x in of.items()],
        *[F.count_if(x & success).alias(f"k_{a}") for a, x in of.items()])
    users = mart.groupBy("experiment_id").agg(F.count("*").alias("n_users"))
    rows = small(experiments.select("experiment_id")).join(users, "experiment_id", "left").join(counts, "experiment_id", "left").na.fill(0)
    test = two_proportion_ztest("k_t", "n_t", "k_c", "n_c")
    return rows.select("experiment_id", "n_users", "n_persons", "n_mixed", F.col("n_c").alias("n_control"), F.col("n_t").alias("n_treatment"),
                       *[test[k].alias(k) for k in ("rate_control", "rate_treatment", "lift", "z", "p_value")])
