"""Simple fraud alerts from the history of customers and terminals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.parsing import read_once
from paysift.operators.running import running_totals

DAY = 86400
CUSTOMER_DAYS = 30
TERMINAL_DAYS = 7
#: Histories are summed in stretches of time this many times as long as they look back.
STRETCH_SPANS = 4
#: An amount above this multiple of the customer's usual one raises an alert.
AMOUNT_FACTOR = 3
#: Fraud scenario of payments with a stolen customer's data.
COMPROMISED_CUSTOMER = 3

#: A terminal counts as compromised where this many of so many payments in a row are fraud.
STRETCH = 8
STRETCH_FRAUDS = 4


def first_payments(analysis: DataFrame) -> DataFrame:
    """One row per transaction id of the analysis rows that name an id, customer, amount and second: the first delivered."""
    needed = ["tranaction_id", "customer_id", "tx_amount", "tx_time_seconds"]
    columns = ["source_file", "line_no", *needed, "terminal_id", "tx_fraud_scenario"]
    known = read_once(analysis.select(*columns), "source_file", "line_no").dropna(subset=needed)
    row = F.struct("source_file", "line_no", *needed[1:], "terminal_id", "tx_fraud_scenario", (F.coalesce("tx_fraud_scenario", F.lit(0)) > 0).alias("fraud"))
    return known.groupBy("tranaction_id").agg(F.min(row).alias("first")).select("tranaction_id", "first.*").drop("source_file", "line_no")


def _recent_totals(payments: DataFrame, entity: str, days: int, totals: dict[str, Column]) -> DataFrame:
    """Add each named total over the same entity's payments of the ``days`` before a payment's second; NULL if there are none.

    An entity's time is cut into stretches of several times ``days``.  The end of each is
    also given to the next one, so that a stretch has all that its payments look back on,
    and a busy terminal is spread over tasks.  A total is the difference of two running
    sums.  Entities that are unknown have no history, and their payments are dealt out by id.
    """
    span = days * DAY
    stretch = STRETCH_SPANS * span
    known = F.coalesce(F.col(entity) >= 0, F.lit(False))
    number = F.expr(f"tx_time_seconds div {stretch}L - if(tx_time_seconds % {stretch}L < 0, 1, 0)")
    second = F.pmod("tx_time_seconds", F.lit(stretch))

    def place(own: bool, of: Column, at: Column) -> Column:
        return F.struct(F.lit(own).alias("_own"), of.alias("_stretch"), at.cast("bigint").alias("_at"))

    own = place(True, F.when(known, number).otherwise(F.col("tranaction_id")), F.when(known, second).otherwise(0))
    both = F.array(own, place(False, number + 1, second - stretch))
    placed = payments.select("*", F.when(known, F.col(entity)).alias("_entity"), F.inline(F.when(known & (second >= stretch - span), both).otherwise(F.array(own))))

    order = Window.partitionBy("_entity", "_stretch").orderBy("_at")
    before, too_old = (order.rangeBetween(Window.unboundedPreceding, -seconds) for seconds in (1, span + 1))
    found = {name: F.sum(value).over(before) - F.coalesce(F.sum(value).over(too_old), F.lit(0)) for name, value in totals.items()}
    return placed.withColumns(found).where("_own").drop("_own", "_entity", "_stretch", "_at")


def with_history(payments: DataFrame) -> DataFrame:
    """Add customer_mean, terminal_payments and terminal_frauds over the days before each payment's second.

    Unknown customers and terminals have no history.  Amounts count to ten decimals and up to 10**18.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    spent = {"_payments": one, "_amount": F.col("tx_amount").try_cast("decimal(28,10)")}
    mean = F.when(F.col("_payments") > 0, F.coalesce(F.col("_amount").cast("double"), F.lit(0.0)) / F.col("_payments"))
    known = _recent_totals(payments, "customer_id", CUSTOMER_DAYS, spent).withColumn("customer_mean", mean).drop(*spent)
    seen = {"terminal_payments": one, "terminal_frauds": F.col("fraud").cast("bigint")}
    return _recent_totals(known, "terminal_id", TERMINAL_DAYS, seen).withColumns({name: F.coalesce(name, none) for name in seen})


def payment_rule_alerts(payments: DataFrame) -> DataFrame:
    """Each payment with its history, an alert for an unusual amount, one for a terminal with much recent fraud, and the truth."""
    return with_history(payments).select(
        "tranaction_id", "customer_mean", "terminal_payments", "terminal_frauds",
        F.coalesce(F.col("tx_amount") > AMOUNT_FACTOR * F.col("customer_mean"), F.lit(False)).alias("amount_alert"),
        ((F.col("terminal_frauds") > 0) & (2 * F.col("terminal_frauds") >= F.col("terminal_payments"))).alias("terminal_alert"),
        "fraud",
    )


def alert_quality(alerts: DataFrame) -> DataFrame:
    """Precision, recall and false-alarm rate of each rule, and of an alert by either."""
    rules = {"amount": F.col("amount_alert"), "terminal": F.col("terminal_alert"), "either": F.col("amount_alert") | F.col("terminal_alert")}
    judged = alerts.select("fraud", F.inline(F.array(*[F.struct(F.lit(n).alias("rule"), a.alias("alert")) for n, a in rules.items()])))
    hits = F.count_if(F.col("alert") & F.col("fraud"))
    return judged.groupBy("rule").agg(
        F.try_divide(hits, F.count_if("alert")).alias("precision"),
        F.try_divide(hits, F.count_if("fraud")).alias("recall"),
        F.try_divide(F.count_if(F.col("alert") & ~F.col("fraud")), F.count_if(~F.col("fraud"))).alias("false_alarm_rate"),
    )


def terminal_compromise_windows(dedup: DataFrame) -> DataFrame:
    """Periods in which a terminal's payments are fraud unusually often.

    A stretch is STRETCH payments in a row with at least STRETCH_FRAUDS frauds.
    Stretches that share a payment are joined and cut to begin and end with a fraud.
    Payments are numbered day by day; only frauds are then compared per terminal:
    a fraud is in a window if it is one of STRETCH_FRAUDS successive frauds that lie
    within one stretch.
    """
    fraud = F.coalesce(F.col("tx_fraud_scenario") > 0, F.lit(False)).cast("bigint")
    rows = dedup.dropna(subset=["terminal_id", "tx_datetime"]).select(
        "terminal_id", "tx_datetime", "transaction_id", F.to_date("tx_datetime").alias("day"), F.lit(1).cast("bigint").alias("one"), fraud.alias("fraud")
    )
    sizes = rows.groupBy("terminal_id").agg(F.sum("one").alias("all_rows"), F.sum("fraud").alias("all_frauds"))
    sizes = sizes.where((F.col("all_rows") >= STRETCH) & (F.col("all_frauds") >= STRETCH_FRAUDS))
    placed = running_totals(rows, ["terminal_id"], "day", ["tx_datetime", "transaction_id"], ["one"])
    frauds = placed.where("fraud = 1").select("terminal_id", "tx_datetime", F.col("running_one").alias("at")).join(sizes, "terminal_id")

    order = Window.partitionBy("terminal_id").orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Where successive frauds that fit into one stretch end, the stretches around them reach up to ``high``.
    begin = F.lag("at", STRETCH_FRAUDS - 1).over(order)
    runs = frauds.withColumn("high", F.when(F.col("at") - begin < STRETCH, F.least(begin + (STRETCH - 1), "all_rows")))
    runs = runs.withColumn("before", F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    apart = F.col("high").isNotNull() & (F.col("before").isNull() | (F.greatest(F.col("at") - (STRETCH - 1), F.lit(1)) > F.col("before")))
    runs = runs.withColumn("number", F.when(F.col("high").isNotNull(), F.sum(apart.cast("int")).over(so_far)))
    # The other frauds of such a run take the number from its end.
    window_no = F.coalesce("number", *[F.lead("number", i).over(order) for i in range(1, STRETCH_FRAUDS)])
    windows = (
        runs.withColumn("window_no", window_no).where("window_no is not null")
        .groupBy("terminal_id", "window_no", "all_rows", "all_frauds")
        .agg(
            F.min("tx_datetime").alias("window_start"), F.max("tx_datetime").alias("window_end"),
            (F.max("at") - F.min("at") + 1).alias("transactions"), F.count(F.lit(1)).alias("fraud_transactions"),
        )
    )
    inside = Window.partitionBy("terminal_id")
    outside = F.try_divide(
        F.col("all_frauds") - F.sum("fraud_transactions").over(inside), F.col("all_rows") - F.sum("transactions").over(inside)
    )
    return windows.select(
        "terminal_id", "window_no", "window_start", "window_end", "transactions", "fraud_transactions",
        (F.col("fraud_transactions") / F.col("transactions")).alias("fraud_rate"), outside.alias("outside_rate"),
    )


def compromised_customers(payments: DataFrame) -> DataFrame:
    """customer_id and the second from which each compromised customer's payments are stolen."""
    stolen = payments.where((F.col("tx_fraud_scenario") == COMPROMISED_CUSTOMER) & (F.col("customer_id") >= 0))
    return stolen.groupBy("customer_id").agg(F.min("tx_time_seconds").alias("stolen_from"))


def terminals_before_compromise(payments: DataFrame, compromised: DataFrame) -> DataFrame:
    """Per known terminal: payments, those followed by a compromise of their customer, and the customers of these.

    Payments made once the customer is compromised do not count.  Both inputs should be
    stored tables: the join then spreads a customer with very many payments over tasks.
    """
    known = payments.where("customer_id >= 0 and terminal_id >= 0").select("customer_id", "terminal_id", "tx_time_seconds")
    joined = known.join(compromised, "customer_id", "left")
    ahead = F.try_subtract("stolen_from", "tx_time_seconds")
    followed = F.coalesce(ahead <= CUSTOMER_DAYS * DAY, F.lit(False))
    before = joined.where(F.col("stolen_from").isNull() | (F.col("tx_time_seconds") < F.col("stolen_from")))
    pairs = before.groupBy("terminal_id", "customer_id").agg(F.count(F.lit(1)).alias("payments"), F.count_if(followed).alias("followed"))
    return pairs.groupBy("terminal_id").agg(F.sum("payments").alias("payments"), F.sum("followed").alias("followed"), F.count_if(F.col("followed") > 0).alias("customers"))


def compromise_sources(terminals: DataFrame) -> DataFrame:
    """Add the share of a terminal's payments that a compromise follows, and its lift over the share of all payments."""
    overall = terminals.select(F.try_divide(F.sum("followed"), F.sum("payments"))).scalar()
    share = F.col("followed") / F.col("payments")
    return terminals.withColumns({"share": share, "lift": F.try_divide(share, overall)})
