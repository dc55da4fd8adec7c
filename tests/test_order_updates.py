"""Marts updated with later order versions equal marts built anew from the updated orders."""

import dataclasses

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from paymart.plans import order_updates
from paymart.plans.marts import FinanceMarts
from paymart.sources.raw import RawInputs, read_raw_table


def _rebuilt(inputs, updates):
    newest = order_updates.latest_versions(updates)
    columns = ["order_id", "customer_id", "order_status", "order_purchase_timestamp"]
    others = inputs.orders.select(*columns).join(newest, "order_id", "left_anti")
    orders = others.unionByName(newest.select(*columns))
    return FinanceMarts(dataclasses.replace(inputs, orders=orders), exact=True).marts()


@pytest.mark.parametrize("fold_every", [20, 2])
def test_updates_in_any_order_equal_a_rebuild(spark, tmp_path, fold_every):
    root = data_dir("odd" if fold_every == 2 else "sf0.001")
    inputs, updates = RawInputs.load(spark, root), read_raw_table(spark, root, "order_updates")
    kept = order_updates.UpdatedMarts(spark, inputs, str(tmp_path / "marts"), fold_every)
    part = F.pmod(F.xxhash64("update_id"), F.lit(3))
    tied = updates.withColumn("update_id", F.col("update_id") + 10**6).withColumn("order_status", F.lit("tied"))
    some_tied = tied.where("crc32(order_id) % 5 = 0")
    # later versions first, then some that share a time with them, then earlier ones
    assert kept.update(updates.where(part == 0)) > 0
    assert kept.update(some_tied) > 0
    kept.update(updates.where(part != 0))
    assert kept.update(updates) == 0
    wanted = _rebuilt(inputs, updates.unionByName(some_tied))
    found = order_updates.UpdatedMarts(spark, inputs, str(tmp_path / "marts")).marts()
    for name, mart in found.items():
        assert mart.count() and mart.schema.fieldNames() == wanted[name].schema.fieldNames()
        assert mart.exceptAll(wanted[name]).isEmpty() and wanted[name].exceptAll(mart).isEmpty(), name


def test_a_stopped_update_changes_nothing(spark, tmp_path, monkeypatch):
    root = data_dir("sf0.001")
    inputs, updates = RawInputs.load(spark, root), read_raw_table(spark, root, "order_updates")
    kept = order_updates.UpdatedMarts(spark, inputs, str(tmp_path / "marts"))
    before = {name: mart.collect() for name, mart in kept.marts().items()}

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(order_updates._SharedMarts, "geo", stop)
    with pytest.raises(KeyboardInterrupt):
        kept.update(updates)
    assert {name: mart.collect() for name, mart in kept.marts().items()} == before
