"""Sequential transfer settlement, computed in parallel rounds.

Each transfer is decided in ``seq`` order against the balances left by the
accepted transfers before it. Written as a loop this is one long chain; but a
decision depends on earlier ones only, and most don't depend on the open ones
at all. Each round sums up, per account and in order, what is settled and what
is open, and settles a transfer

* if the payer could pay even if all open debits before it were accepted and all
  open credits rejected, or could not pay in the opposite case;
* or if all transfers up to it are decided as guessed: the guess starts with
  "accepted" and is then what the round before found.

The first open transfer always settles, so the rounds end; in practice a
handful settle a batch. Only open transfers and those just settled go into the
next round. Every round is written to the shared folder, which keeps lineage
short and lets a lost executor recompute only one round. The longest runs come
from chains in which each rejection causes the next: one round for each.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.grouping import add_earlier_sums, sort_into_pieces
from tillroll.sources.storage import new_location, write_parquet


def _static_checks(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests with the reason known before any balance is looked at."""
    known_from = accounts.select(F.col("id").alias("from_id"), F.col("balance").alias("_from_balance"))
    known_to = accounts.select(F.col("id").alias("to_id"), F.lit(True).alias("_to_known"))
    amount = F.col("amount")
    bad_amount = amount.isNull() | (amount <= 0) | (amount != F.floor(amount))
    return (
        requests.select("seq", "from_id", "to_id", "amount")
        .join(known_from, "from_id", "left")
        .join(known_to, "to_id", "left")
        .withColumn(
            "_static",
            F.when(bad_amount, "bad_amount")
            .when(F.col("from_id") == F.col("to_id"), "self_transfer")
            .when(F.col("_from_balance").isNull() | F.col("_to_known").isNull(), "unknown_account"),
        )
        .withColumn("_amt", F.when(F.col("_static").isNull(), amount.cast("bigint")))
    )


def _legs(checked: DataFrame, initial: DataFrame) -> DataFrame:
    """One debit leg per request from a known account (without an amount when the
    request is rejected up front) and one credit leg per valid request."""
    debit = checked.filter(F.col("_from_balance").isNotNull()).select(F.col("from_id").alias("account"), "seq", F.col("_amt").alias("amount"), F.lit(True).alias("is_debit"))
    credit = checked.filter(F.col("_static").isNull()).select(F.col("to_id").alias("account"), "seq", F.col("_amt").alias("amount"), F.lit(False).alias("is_debit"))
    return debit.unionByName(credit).join(initial, "account")


def _signed_amount():
    return F.when(F.col("is_debit"), -F.col("amount")).otherwise(F.col("amount"))


def _judge(legs: DataFrame) -> DataFrame:
    """Decide the open transfers as far as the round can tell, on both of their legs.

    ``known`` is the account's balance before a leg by all that is settled, ``verdict`` the
    certain decision or NULL, ``found`` the decision if all guesses before it are right.
    """
    amount, is_open = F.col("amount"), F.col("open")
    sums = {
        "_settled": F.when(~is_open, _signed_amount()),
        "_debits": F.when(is_open & F.col("is_debit"), amount),
        "_credits": F.when(is_open & ~F.col("is_debit"), amount),
        "_guessed": F.when(is_open & F.col("guess"), _signed_amount()),
    }
    summed = add_earlier_sums(legs, ["account"], sums).filter("open").withColumn("known", F.col("known") + F.col("_settled"))
    certain = F.when(F.col("known") - F.col("_debits") >= amount, True).when(F.col("known") + F.col("_credits") < amount, False)
    both = Window.partitionBy("seq")
    return summed.withColumns({
        "verdict": F.max(F.when(F.col("is_debit"), certain)).over(both),
        "found": F.max(F.when(F.col("is_debit"), F.col("known") + F.col("_guessed") >= amount)).over(both),
    }).drop(*sums)


def settle(accounts: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(outcomes, final balances).

    outcomes: seq, status ('accepted'/'rejected'), reason (NULL when
    accepted; 'bad_amount', 'self_transfer', 'unknown_account' or
    'insufficient_funds'), balance_after (payer's balance after the request;
    NULL for an unknown payer). final balances: account id and balance.
    """
    spark = accounts.sparkSession
    work = new_location(spark, "transfer_rounds")
    initial = accounts.select(F.col("id").alias("account"), F.col("balance").alias("initial"))
    checked = write_parquet(_static_checks(accounts, requests), f"{work}/checked")
    legs = sort_into_pieces(_legs(checked, initial), ["account"], [F.col("seq")])
    current = legs.filter("amount is not null").withColumns({"known": F.col("initial"), "open": F.lit(True), "guess": F.lit(True)})
    accepted = checked.select("seq").limit(0)
    for number in count(1):  # ends: every round settles at least the first open transfer
        judged = write_parquet(_judge(current), f"{work}/round-{number}")
        wrong, left = judged.agg(F.min(F.when(F.col("found") != F.col("guess"), F.col("seq"))), F.count_if(F.col("verdict").isNull())).first()
        right = F.lit(True) if wrong is None else F.col("seq") < wrong
        decided = judged.withColumn("verdict", F.when(right, F.col("found")).otherwise(F.col("verdict")))
        accepted = accepted.unionByName(decided.filter("is_debit and verdict").select("seq"))
        if wrong is None or left == 0:
            break
        current = decided.filter("verdict is null or verdict").withColumns({"open": F.col("verdict").isNull(), "guess": F.col("found")}).drop("verdict", "found")

    moves = write_parquet(legs.join(accepted.withColumn("accepted", F.lit(True)), "seq", "left"), f"{work}/moves")
    moved = F.when(F.col("accepted"), _signed_amount()).otherwise(F.lit(0))
    payer = add_earlier_sums(moves, ["account"], {"_earlier": moved}).filter("is_debit")
    payer = payer.select("seq", "accepted", (F.col("initial") + F.col("_earlier") + moved).alias("balance_after"))
    outcomes = (
        checked.select("seq", "_static")
        .join(payer, "seq", "left")
        .select(
            "seq",
            F.when(F.coalesce("accepted", F.lit(False)), "accepted").otherwise("rejected").alias("status"),
            F.when(F.coalesce("accepted", F.lit(False)), F.lit(None).cast("string"))
            .otherwise(F.coalesce("_static", F.lit("insufficient_funds")))
            .alias("reason"),
            F.col("balance_after").cast("bigint").alias("balance_after"),
        )
    )
    net = moves.filter("accepted").groupBy("account").agg(F.sum(_signed_amount()).alias("_net"))
    balances = initial.join(net, "account", "left").select(
        F.col("account").alias("id"), (F.col("initial") + F.coalesce("_net", F.lit(0))).cast("bigint").alias("balance")
    )
    return outcomes, balances
