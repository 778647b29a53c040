import pytest

from quotelake.errors import StorageError
from quotelake.sinks import layered
from quotelake.sinks.appended import Appender
from quotelake.sinks.layered import LayeredTable
from quotelake.workspace import create_small_df
from tests.support import collect_rows

SCHEMA = {"key": "int", "amount": "int", "part": "int"}


def test_layer_compaction_does_not_restore_deleted_rows(spark, root, monkeypatch):
    monkeypatch.setattr(layered, "LAYERS_PER_FOLD", 2)
    table = LayeredTable(spark, root, SCHEMA, "part", ["key"])
    for amount in range(2):
        table.upsert(
            create_small_df(spark, [(key, amount, 0) for key in range(400)], SCHEMA)
        )
    table.exchange(
        table.read().filter("key < 2"), create_small_df(spark, [(1, None, 0)], SCHEMA)
    )
    table.upsert(create_small_df(spark, [(2, 7, 0), (500, 7, 1)], SCHEMA))

    expected = [
        (1, None, 0),
        (2, 7, 0),
        *((key, 1, 0) for key in range(3, 400)),
        (500, 7, 1),
    ]
    assert collect_rows(table.reopened().read()) == expected
    assert len(table.layers.folders([0])) == 1
    for num_keys in (3, 399):
        keys_df = create_small_df(
            spark, [(key, 0, 0) for key in range(num_keys)], SCHEMA
        ).drop("amount")
        assert collect_rows(table.matching(keys_df)) == expected[: num_keys - 1]


def test_append_rejects_duplicate_batch_number(spark, root):
    appender = Appender(spark, root, "receipts")
    writers = {"numbers": spark.range(5).write}
    appender.append(1, writers, note="first")
    with pytest.raises(StorageError):
        appender.append(1, writers, note="second")
    appender.finish()
    assert (appender.last_number(), appender.receipt(1)["note"]) == (1, "first")
    assert spark.read.parquet(f"{root}/numbers").count() == 5
