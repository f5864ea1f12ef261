import json
import os
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from holdfast.plans import expected_sql, jobs
from holdfast.settings import public_settings
from holdfast.streaming.broker import (
    RECORD_SCHEMA,
    KafkaBroker,
    RecordFiles,
    Subscription,
    from_kafka_columns,
)
from holdfast.streaming.payloads import Payload
from holdfast.streaming.records import RawIngestionJob
from holdfast.streaming.tables import RequestDeduplicationJob
from holdfast.workspace import small_table
from tests.support import assert_matches_sql, assert_rows

ORDERS = Payload(
    "orders",
    "id bigint not null, small smallint, price decimal(5,2), ratio double, paid boolean, "
    "note string, at timestamp_ntz, day date",
)


def records(spark, payloads, topic="orders", partition=0, first_offset=0):
    values = (
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    )
    rows = [
        (
            topic,
            partition,
            first_offset + n,
            datetime(2025, 3, 9, 2, 30),
            0,
            b"\xff\x00",
            value,
            None,
        )
        for n, value in enumerate(values)
    ]
    return small_table(spark, rows, RECORD_SCHEMA)


def test_valid_payloads_parse_to_typed_columns(spark):
    cases = [
        ('{"id": 1}', {}),
        ('{"id":1,"_seal":"x","_error":"y"}', {}),
        ('{"id":1,"extra":' + "7" * 1_200 + "}", {}),
        (' {\n"note" : null, "price": null, "extra": [{"id": "x"}], "id":1 }\n', {}),
        (
            '{"id":1,"small":-32768,"price":7,"ratio":2}',
            {"small": -32768, "price": Decimal("7.00"), "ratio": 2.0},
        ),
        (
            '{"id":1,"price":1.5e1,"ratio":1e-3,"paid":false}',
            {"price": Decimal("15.00"), "ratio": 0.001, "paid": False},
        ),
        (json.dumps({"id": 1, "note": ' é"💳\n'}), {"note": ' é"💳\n'}),
        (
            '{"id":1,"note":"","day":"2021-01-01"}',
            {"note": "", "day": date(2021, 1, 1)},
        ),
        (
            '{"id":1,"note":"null","at":"2025-03-09T02:30:00.25"}',
            {"note": "null", "at": datetime(2025, 3, 9, 2, 30, 0, 250000)},
        ),
    ]
    parsed_df = ORDERS.parse(records(spark, [payload for payload, _ in cases]))
    expected = [
        (n, *({"id": 1, **values}.get(name) for name in ORDERS.schema.names))
        for n, (_, values) in enumerate(cases)
    ]
    assert_rows(
        ORDERS.valid_rows(parsed_df).drop("record_ts", "partition_no"), expected
    )


def test_invalid_payloads_are_quarantined_with_raw_bytes(spark, folder):
    # Synthetic, deliberately malformed payloads.
    invalid = [
        None,
        "",
        "null",
        "7",
        "{}",
        '{"id":null}',
        '{"id":1',
        '[{"id":1}]',
        '{"id":1} x',
        '{"id":1}{"id":2}',
    ]
    invalid += [
        '{"id":1},{"id":2}',
        '{"id":1}]}',
        '{"id":1}],"items":[{},{"id":2}',
        "{'id':1}",
        b'{"id":1,"note":"\xc3("}',
    ]
    invalid_values_by_field = {
        "id": ['"1"', "1.5", "true", str(2**63)],
        "small": ["32768", '""'],
        "price": ['"7"', "1.005", "1000", "true"],
        "ratio": ['"NaN"', "NaN", '"1.5"', "1e999"],
        "paid": ["1", '"true"'],
        "note": ["5", "true", "{}", '["a"]'],
        "at": [
            "1736442300",
            '"2025-01-09"',
            '"2025-01-09T17:05:00Z"',
            '"2025-02-30T00:00:00"',
        ],
        "day": ["18628", '"2021"', '"2021-01-01T00:00:00"', '""'],
    }
    for name, values in invalid_values_by_field.items():
        invalid += [
            f'{{"{name}":{value}}}' if name == "id" else f'{{"id":1,"{name}":{value}}}'
            for value in values
        ]
    input_df = records(spark, invalid)
    input_df.write.parquet((folder / "inbox").path)

    job = RequestDeduplicationJob(folder, ORDERS, ["id"])
    stream = RecordFiles((folder / "inbox").path).subscribe(
        Subscription(["orders"], "earliest"), folder
    )
    assert job.catch_up(stream).collect() == []
    preserved_columns = ["record_offset", "record_value"]
    assert_rows(
        job.quarantine.read().select(*preserved_columns),
        input_df.select(*preserved_columns).collect(),
    )


def test_subscription_skips_backlog_only_on_first_start(spark, folder):
    input_dir = (folder / "inbox").path

    def append_records(count, **kwargs):
        records(spark, [b"\xfe\x00"] * count, **kwargs).write.mode("append").parquet(
            input_dir
        )

    def restart_job():
        job = RawIngestionJob(folder)
        job.catch_up(RecordFiles(input_dir).subscribe(Subscription(["orders"]), folder))
        return job

    append_records(3)
    assert restart_job().result().isEmpty()
    append_records(2, first_offset=3)
    append_records(1, partition=1)
    append_records(4, topic="Orders")
    restart_job()
    append_records(1, first_offset=9)
    job = restart_job()
    assert_rows(job.progress(), [("orders", 0, 3, 9, 3, 6), ("orders", 1, 0, 0, 1, 2)])
    assert_rows(
        job.result().select("record_key", "record_value").distinct(),
        [(b"\xff\x00", b"\xfe\x00")],
    )


def test_starting_at_latest_offset_does_not_read_backlog_payloads(spark, folder):
    input_dir = (folder / "inbox").path
    records(spark, ["old"] * 3).coalesce(1).write.parquet(input_dir)
    stream = RecordFiles(input_dir).subscribe(Subscription(["orders"]), folder)
    # Deliberately corrupt the backlog file so that any attempt to read it fails.
    (backlog_file,) = Path(input_dir).glob("part-*")
    original_stat = backlog_file.stat()
    backlog_file.write_bytes(bytes(original_stat.st_size))
    os.utime(backlog_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    records(spark, ["old", "new"], first_offset=2).write.mode("append").parquet(
        input_dir
    )
    assert_rows(
        RawIngestionJob(folder).catch_up(stream).select("record_value"), [(b"new",)]
    )


def test_time_ordered_stream_lookup_finds_features_from_earlier_batches(
    spark, tables, tmp_path
):
    rows = pq.read_table(Path(tables) / "topic_records.parquet").sort_by("record_ts")
    input_dir = tmp_path / "data" / "topic_records.parquet"
    input_dir.mkdir(parents=True)
    for batch_index, batch in enumerate(
        [rows[: len(rows) // 2], rows[:0], rows[len(rows) // 2 :]]
    ):
        pq.write_table(batch, input_dir / f"wave-{batch_index}.parquet")
        result_df = jobs()["stream_feature_lookup"](
            spark, str(input_dir.parent), str(tmp_path / "work")
        )
    assert_matches_sql(result_df, tables, expected_sql("stream_feature_lookup"))


def test_running_job_processes_backlog_in_micro_batches_then_new_files(spark, folder):
    input_dir = (folder / "inbox").path

    def append_record(offset):
        records(spark, ['{"id":1}'], first_offset=offset).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)

    append_record(0)
    append_record(1)
    job = RequestDeduplicationJob(folder, ORDERS, ["id"])
    stream = RecordFiles(input_dir, bytes_per_batch=1).subscribe(
        Subscription(["orders"], "earliest"), folder
    )
    query = job.start(stream, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert_rows(job.result().select("id", "deliveries"), [(1, 2)])
        append_record(2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.table.batches() == [0, 1, 2]
    assert_rows(job.result().select("id", "deliveries"), [(1, 3)])


def test_kafka_settings_map_to_connector_options():
    # The hosts, file paths and passwords are dummy values.
    broker = KafkaBroker(
        "a:9093,b:9093",
        "SSL",
        "/certs/trust.jks",
        "/certs/key.jks",
        "hush1",
        "hush2",
        "hush3",
    )
    assert broker.options(Subscription(["one", "two"])) == {
        "kafka.bootstrap.servers": "a:9093,b:9093",
        "kafka.security.protocol": "SSL",
        "kafka.ssl.truststore.location": "/certs/trust.jks",
        "kafka.ssl.keystore.location": "/certs/key.jks",
        "kafka.ssl.keystore.password": "hush1",
        "kafka.ssl.truststore.password": "hush2",
        "kafka.ssl.key.password": "hush3",
        "subscribe": "one,two",
        "failOnDataLoss": False,
        "includeHeaders": True,
        "startingOffsets": "latest",
    }
    assert "hush" not in repr(broker) + str(public_settings(broker))


def test_kafka_columns_are_renamed_and_timestamps_are_utc(spark):
    kafka_df = spark.sql(
        "SELECT X'01' AS key, X'02' AS value, 't' AS topic, 3 AS partition, 4L AS offset, 0 AS timestampType, "
        "TIMESTAMP '2025-03-09 02:30:00.000001Z' AS timestamp, "
        "array(struct('origin' AS key, X'03' AS value)) AS headers"
    )
    expected = ("t", 3, 4, datetime(2025, 3, 9, 2, 30, 0, 1), 0, b"\x01", b"\x02")
    assert (
        from_kafka_columns(kafka_df).dtypes
        == small_table(spark, [], RECORD_SCHEMA).dtypes
    )
    assert_rows(from_kafka_columns(kafka_df), [(*expected, [("origin", b"\x03")])])
    assert_rows(from_kafka_columns(kafka_df.drop("headers")), [(*expected, None)])
