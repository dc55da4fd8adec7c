"""The four marts kept up to date with later versions of orders.

A new version of an order can change which customer, place and month its
payments belong to. The payments themselves stay as they are, and with them
the payment method mart and the payment threshold. An update therefore writes

* the fact's rows of the changed orders, which readers take instead of the older ones;
* shares: what these orders add to the totals of a customer, place, payment
  type and number of instalments, and, with the sign turned, what they added before;
* the customer and regional marts, summed up from all shares. Any change may move the
  threshold between their segments, so their rows are written anew, without
  reading payments or the fact.

All parts of an update are committed by one log entry.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paymart.functions.columns import cents_to_money, clean_text, parse_purchase_time, safe_ratio, to_cents
from paymart.operators.cleaning import clean_customers, order_item_totals, paid_payments
from paymart.operators.quantiles import Threshold
from paymart.plans.marts import PERSON_KEY, FinanceMarts, non_blank
from paymart.schemas import CUSTOMER_MART, FACT_MART, FACT_SCHEMA, GEO_MART, MART_SCHEMAS, METHOD_MART
from paymart.session import stored
from paymart.sources.raw import RawInputs
from paymart.streaming.epochs import committed_epochs, fold_epochs, write_epoch

FOLD_EVERY = 20
SHARE_KEY = (*PERSON_KEY, "payment_type", "payment_installments")
VERSION_SCHEMA = "order_id string, updated_at timestamp, update_id bigint, update_no bigint"
THRESHOLD_SCHEMA = "p80 double, n_rows bigint"
SHARE_SCHEMA = (
    "customer_unique_id string, customer_city string, customer_state string, payment_type string, "
    "payment_installments int, cents bigint, rows bigint, orders bigint"
)
FACT_ROWS = StructType([*FACT_SCHEMA.fields, StructField("update_no", LongType())])


def latest_versions(updates: DataFrame) -> DataFrame:
    """The newest version of each order: greatest updated_at, ties by greatest update_id."""
    newest = F.max_by(F.struct("customer_id", "order_status", "order_purchase_timestamp"), F.struct("updated_at", "update_id"))
    made = F.max(F.struct("updated_at", "update_id"))
    return updates.groupBy("order_id").agg(made.alias("_made"), newest.alias("_order")).select("order_id", "_made.*", "_order.*")


def shares(fact: DataFrame, sign: int = 1) -> DataFrame:
    """What fact rows add to the customer and regional totals (or take away with ``sign`` -1).

    Orders are counted in rows of their own, since one may have several payment types."""
    paid = fact.groupBy(*SHARE_KEY).agg(F.sum(to_cents("payment_value")).alias("cents"), F.count(F.lit(1)).alias("rows"))
    orders = fact.groupBy(*PERSON_KEY).agg(F.count_distinct("order_id").alias("orders"))
    both = paid.unionByName(orders, allowMissingColumns=True)
    return both.select(*SHARE_KEY, *[(F.coalesce(c, F.lit(0)) * sign).alias(c) for c in ("cents", "rows", "orders")])


def add_up(all_shares: DataFrame) -> DataFrame:
    """One row per key of what is left when all shares are summed."""
    sums = [F.sum(c).alias(c) for c in ("cents", "rows", "orders")]
    return all_shares.groupBy(*SHARE_KEY).agg(*sums).where("rows != 0 OR orders != 0")


class _SharedMarts(FinanceMarts):
    """The customer and regional marts, from shares instead of the fact."""

    def __init__(self, all_shares: DataFrame) -> None:
        super().__init__(None, exact=True)
        self._shares = all_shares

    @cached_property
    def customer_totals(self) -> DataFrame:
        known = self._shares.where(non_blank("customer_unique_id"))
        totals = known.groupBy(*PERSON_KEY).agg(
            F.sum("cents").alias("_cents"),
            F.sum("rows").alias("_rows"),
            F.sum("orders").alias("total_orders"),
            F.max(F.when(F.col("rows") > 0, F.col("payment_installments"))).alias("max_installments"),
        )
        total = cents_to_money("_cents")
        return stored(
            totals.select(
                *PERSON_KEY,
                total.alias("total_payment_value"),
                "total_orders",
                safe_ratio(total, "_rows").alias("avg_payment_value"),
                "max_installments",
            ),
            "customer_totals",
        )

    @cached_property
    def spend_by_type(self) -> DataFrame:
        spend = self._shares.where("rows > 0").groupBy("customer_unique_id", "payment_type")
        return spend.agg(cents_to_money(F.sum("cents")).alias("payment_type_value"))

    def geo_grain(self, *measures: Column) -> DataFrame:
        placed = self._shares.where(non_blank("customer_state")).groupBy("customer_state", "customer_city", "customer_unique_id")
        return placed.agg(F.sum("cents").alias("_cents"), F.sum("rows").alias("_rows"), F.sum("orders").alias("_orders"))


class UpdatedMarts:
    """The marts under ``root``: built once from the export, then updated.

    Every 20 updates the fact's and the shares' rows so far are folded into one table each.
    """

    def __init__(self, spark: SparkSession, inputs: RawInputs, root: str, fold_every: int = FOLD_EVERY) -> None:
        self._spark, self._inputs, self._root, self._fold_every = spark, inputs, root, fold_every
        if not self._paths("shares"):
            self._build()

    def _paths(self, output: str) -> dict[int, str]:
        return committed_epochs(self._spark, self._root, output)

    def _read(self, output: str, schema) -> DataFrame:
        paths = self._paths(output)
        return self._spark.read.schema(schema).parquet(*paths.values()) if paths else self._spark.createDataFrame([], schema)

    def _build(self) -> None:
        """The marts from the export, as update number 0."""
        built = FinanceMarts(self._inputs, exact=True)
        fact = stored(built.fact.withColumn("update_no", F.lit(0).cast("bigint")), "fact")
        all_shares = stored(shares(fact), "shares")
        method = FinanceMarts(None, fact=fact).method
        threshold = built.payment_threshold.to_frame(self._spark)
        self._write(0, {FACT_MART: fact, "shares": all_shares, METHOD_MART: method, "threshold": threshold}, all_shares)

    def _write(self, number: int, outputs: dict[str, DataFrame], all_shares: DataFrame) -> None:
        marts = _SharedMarts(all_shares)
        write_epoch({**outputs, CUSTOMER_MART: marts.customer, GEO_MART: marts.geo()}, self._root, number)

    @property
    def _applied(self) -> DataFrame:
        """The version that counts for each updated order, and the update that brought it."""
        versions = self._read("versions", VERSION_SCHEMA)
        last = F.max(F.struct("updated_at", "update_id", "update_no")).alias("_last")
        return versions.groupBy("order_id").agg(last).select("order_id", "_last.*")

    def update(self, updates: DataFrame) -> int:
        """Take in versions of orders; returns how many orders got a newer one.

        Versions that came before, or are older than one that did, change nothing."""
        applied = self._applied.select("order_id", F.struct("updated_at", "update_id").alias("_known"))
        newest = latest_versions(updates).join(applied, "order_id", "left")
        is_new = F.col("_known").isNull() | (F.struct("updated_at", "update_id") > F.col("_known"))
        changed = stored(newest.where(is_new).drop("_known"), "order_versions")
        count = changed.count()
        if count:
            self._apply(changed)
        return count

    def _apply(self, changed: DataFrame) -> None:
        number = max(self._paths("shares")) + 1
        if number % self._fold_every == 0:
            fold_epochs(self._fact_rows(), self._root, FACT_MART, number - 1)
            fold_epochs(add_up(self._read("shares", SHARE_SCHEMA)), self._root, "shares", number - 1)
        ids = changed.select("order_id")
        builder = FinanceMarts.from_clean(
            payments=stored(paid_payments(self._inputs.payments).join(ids, "order_id", "left_semi"), "changed_payments"),
            orders=changed.select(
                "order_id",
                clean_text("customer_id").alias("customer_id"),
                clean_text("order_status").alias("order_status"),
                parse_purchase_time("order_purchase_timestamp").alias("order_purchase_timestamp"),
                F.col("order_purchase_timestamp").alias("_purchase_text"),
            ),
            customers=clean_customers(self._inputs.customers),
            item_totals=order_item_totals(self._inputs.items.join(ids, "order_id", "left_semi")),
            payment_threshold=Threshold(*self._read("threshold", THRESHOLD_SCHEMA).first()),
        )
        fact = stored(builder.fact.withColumn("update_no", F.lit(number).cast("bigint")), "changed_fact")
        replaced = self._fact_rows().join(ids, "order_id", "left_semi")
        moved = stored(add_up(shares(fact).unionByName(shares(replaced, -1))), "moved_shares")
        versions = changed.select("order_id", "updated_at", "update_id", F.lit(number).cast("bigint").alias("update_no"))
        all_shares = add_up(self._read("shares", SHARE_SCHEMA).unionByName(moved))
        self._write(number, {FACT_MART: fact, "shares": moved, "versions": versions}, all_shares)

    def _fact_rows(self) -> DataFrame:
        """The rows of each order that its last update wrote, or the export's."""
        rows = self._read(FACT_MART, FACT_ROWS)
        last = self._applied.select("order_id", F.col("update_no").alias("_last"))
        return rows.join(last, "order_id", "left").where("update_no = coalesce(_last, 0)").select(*rows.columns)

    def marts(self) -> dict[str, DataFrame]:
        """The four marts as of the last update."""
        newest = {name: self._paths(name) for name in (CUSTOMER_MART, METHOD_MART, GEO_MART)}
        read = {name: self._spark.read.schema(MART_SCHEMAS[name]).parquet(paths[max(paths)]) for name, paths in newest.items()}
        return {FACT_MART: self._fact_rows().select(*FACT_SCHEMA.fieldNames()), **read}
