"""Programs on the chain: what they rely on and how they are used."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.operators.dedup import latest_per_key

# A source line that imports another program; white space around it doesn't matter.
IMPORT_LINE = r"(?m)^[^\S\n]*import[^\S\n]+([^\s;]+);[^\S\n]*$"


def current_programs(deployments: DataFrame) -> DataFrame:
    """The deployment in force of each program: greatest edition, then block, then transaction."""
    order = [F.col(c).desc_nulls_last() for c in ("edition", "deployment_block_id", "tx_id")]
    return latest_per_key(deployments.where(F.col("program_id").isNotNull()), ["program_id"], order)


def program_dependencies(deployments: DataFrame) -> DataFrame:
    """Every program that a deployed one imports, directly or through others, by the shortest chain.

    Each round joins all chains known so far with each other, which doubles their length, so a
    chain of a thousand imports takes ten rounds.  Circles end because only shorter chains
    replace known ones.  Every round is checkpointed; only a count and a sum reach the caller.
    """
    programs = current_programs(deployments)
    imports = programs.select("program_id", F.explode(F.regexp_extract_all("program", F.lit(IMPORT_LINE), 1)).alias("dependency"))
    chains = imports.distinct().withColumn("depth", F.lit(1)).checkpoint()
    size = F.struct(F.count("*"), F.sum("depth"))
    known = None
    while (now := chains.agg(size).first()[0]) != known:
        known = now
        onward = chains.select(F.col("program_id").alias("dependency"), F.col("dependency").alias("next"), F.col("depth").alias("more"))
        longer = chains.join(onward, "dependency").select("program_id", F.col("next").alias("dependency"), F.col("depth") + F.col("more"))
        chains = chains.union(longer).groupBy("program_id", "dependency").agg(F.min("depth").alias("depth")).checkpoint()
    deployed = programs.select(F.col("program_id").alias("dependency"), F.lit(True).alias("deployed"))
    return chains.join(deployed, "dependency", "left").select(
        "program_id", "dependency", "depth", F.coalesce("deployed", F.lit(False)).alias("is_deployed")
    )


def program_first_calls(programs: DataFrame, calls: DataFrame) -> DataFrame:
    """First and latest call of every program, with counts; programs never called stay.

    Calls are totalled per program before they meet the programs, so one program with most of
    the calls is no hot key.
    """
    deployed = programs.where(F.col("program_id").isNotNull()).groupBy("program_id").agg(
        F.count_distinct("edition").alias("editions"), F.min("deployment_block_timestamp").alias("deployed_at")
    )
    timed = F.col("block_timestamp").isNotNull()
    used = calls.groupBy("program_id").agg(
        F.count("*").alias("calls"),
        F.count_if("succeeded").alias("succeeded_calls"),
        F.min(F.when(timed, F.struct("block_timestamp", "tx_id"))).alias("first"),
        F.max("block_timestamp").alias("last_call_at"),
    )
    return deployed.join(used, "program_id", "left").select(
        "program_id", "editions", "deployed_at",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("calls", "succeeded_calls")),
        F.col("first.block_timestamp").alias("first_call_at"), "last_call_at",
        F.col("first.tx_id").alias("first_call_tx_id"),
    )


def program_upgrade_impact(deployments: DataFrame, calls: DataFrame) -> DataFrame:
    """Calls and failure rate of each program edition while it was in force, and the change from the edition before.

    Calls are totalled per program and block first, so a program with most of the calls brings
    at most one row for each block to the join.
    """
    order = Window.partitionBy("program_id").orderBy("deployed_block", F.col("edition").asc_nulls_first())
    editions = (
        deployments.where(F.col("program_id").isNotNull())
        .groupBy("program_id", "edition")
        .agg(F.min("deployment_block_id").alias("deployed_block"))
        .withColumn("replaced_block", F.lead("deployed_block").over(order))
    )
    blocks = calls.groupBy(F.col("program_id").alias("called"), "block_id").agg(
        F.count("*").alias("calls"), F.count_if(~F.col("succeeded")).alias("failed_calls"))
    in_force = (F.col("block_id") > F.col("deployed_block")) & (
        F.col("replaced_block").isNull() | (F.col("block_id") <= F.col("replaced_block")))
    rate = F.try_divide("failed_calls", "calls")
    return (
        editions.join(blocks, (F.col("program_id") == F.col("called")) & in_force, "left")
        .groupBy("program_id", "edition", "deployed_block", "replaced_block")
        .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("calls", "failed_calls")))
        .withColumn("failure_rate", rate)
        .withColumn("rate_change", F.col("failure_rate") - F.lag("failure_rate").over(order))
    )
