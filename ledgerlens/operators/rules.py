"""Search for simple fraud rules among combinations of signal values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RULE_COLUMNS = ("transaction_type", "amount_category", "time_of_day", "sender_balance_zero",
                "receiver_is_merchant", "balance_mismatch")


def fraud_rules(mart: DataFrame) -> DataFrame:
    """The rules that no other rule beats in frauds caught, false alarms and brevity.

    A rule asks for one value in each of one to six signal columns. The payments
    are first counted per combination of values; all rules are then sums over
    these few counts. Of rules with equal counts the shortest stay, ties included.
    Null is no value that a rule can ask for.
    """
    counts = (mart.where(F.col("is_fraud").isin(0, 1)).groupBy(*RULE_COLUMNS)
              .agg(F.count("*").alias("n"), F.sum("is_fraud").alias("frauds")))
    conditions = [F.when(F.grouping(c) == 0, F.concat(F.lit(f"{c}="), F.col(c).cast("string")))
                  for c in RULE_COLUMNS]
    n_conditions = reduce(lambda a, b: a + b, (1 - F.grouping(c) for c in RULE_COLUMNS))
    asked = F.array_compact(F.array(*conditions))
    rules = (counts.cube(*RULE_COLUMNS)
             .agg(F.sum("n").alias("n_flagged"), F.sum("frauds").alias("n_fraud"),
                  n_conditions.cast("int").alias("n_conditions"), asked.alias("asked"))
             # A condition on null leaves no text, so such rules are shorter than they should be.
             .where("n_fraud > 0 AND n_conditions > 0 AND size(asked) = n_conditions")
             .select(F.array_join("asked", " and ").alias("rule"), "n_conditions", "n_flagged",
                     "n_fraud", (F.col("n_flagged") - F.col("n_fraud")).alias("false_alarms")))

    # From the most frauds down, a count of frauds is worth having only with fewer
    # false alarms than all larger ones.
    more = Window.orderBy(F.desc("n_fraud")).rowsBetween(Window.unboundedPreceding, -1)
    shortest = (rules.groupBy("n_fraud")
                .agg(F.min(F.struct("false_alarms", "n_conditions")).alias("best"))
                .select("n_fraud", "best.*")
                .withColumn("fewest", F.min("false_alarms").over(more))
                .where("fewest IS NULL OR false_alarms < fewest").drop("fewest"))
    all_frauds = counts.agg(F.sum("frauds").alias("all_frauds"))
    return (rules
            .join(shortest, ["n_fraud", "false_alarms", "n_conditions"])
            .join(F.broadcast(all_frauds))
            .select("rule", "n_conditions", "n_flagged", "n_fraud",
                    (F.col("n_fraud") / F.col("n_flagged")).alias("precision_fraud"),
                    (F.col("n_fraud") / F.col("all_frauds")).alias("recall_fraud")))
