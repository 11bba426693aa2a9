"""Message decoding and quarantine reasons on messages made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import re

from vaultflow.operators import decode
from vaultflow.sources.tables import MESSAGE_SCHEMA


def _msg(topic, offset, value, key=b'{"id":1}'):
    if isinstance(value, dict):
        value = json.dumps(value).encode()
    return (key, value, topic, 0, offset, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc))


def _payload(op, before=None, after=None, ts_ms=1772409600000):
    return {"payload": {"before": before, "after": after, "op": op, "source": {"ts_ms": ts_ms, "table": "x"}}}


def test_reasons_and_valid_events(spark):
    cat = "postgres.public.categories"
    items = "postgres.public.purchase_items"
    rows = [
        _msg(cat, 1, _payload("c", after={"category_id": 7, "category_name": "Books"})),
        _msg(cat, 1, _payload("c", after={"category_id": 7, "category_name": "Books"})),  # exact repeat
        _msg(cat, 2, _payload("d", before={"category_id": 7, "category_name": None})),
        _msg(cat, 3, None),  # tombstone
        _msg(cat, 4, b"\xff\xfe{"),  # not UTF-8
        _msg(cat, 5, b'{"payload":{"op":"c",'),  # truncated JSON
        _msg(cat, 6, _payload("c", after={"category_id": "x7", "category_name": "Books"})),  # id as string
        _msg(cat, 7, _payload("c", after={"category_id": 8, "category_name": 5})),  # text as number
        _msg(cat, 8, _payload("c", after={"category_id": 8})),  # missing column
        _msg(cat, 9, _payload("z", after={"category_id": 8, "category_name": "A"})),  # unknown op
        _msg(items, 10, _payload("u", after={"product_id": 1, "purchase_id": 2, "product_count": 3, "product_price": 4})),
        _msg(items, 11, _payload("c", after={"product_id": 1, "purchase_id": 2, "product_count": None, "product_price": 4})),
        _msg("__debezium-heartbeat.postgres", 12, b'{"ts_ms":1}'),
        _msg("postgres.public.audit_log", 13, _payload("c", after={"x": 1})),
    ]
    event = json.dumps(_payload("c", after={"category_id": 7, "category_name": "[Books]"}))
    # made up: a valid event, or another value, with text behind it
    trailing = [event + " x", event + "," + event, event + "],[1", event + "}", "12 abc", ""]
    rows += [_msg(cat, 20 + i, text.encode()) for i, text in enumerate(trailing)]
    rows.append(_msg(cat, 30, (" " + event + "\n").encode()))
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    reasons = {r.offset: r.reason for r in decode.quarantined(messages).collect()}
    junk = {20, 21, 22, 23, 24, 25}
    assert {o for o, r in reasons.items() if r == "bad_json"} == junk | {5}
    reasons = {o: r for o, r in reasons.items() if o not in junk}
    assert reasons == {3: "tombstone", 4: "not_utf8", 5: "bad_json", 6: "bad_event", 7: "bad_event", 8: "bad_event",
                       9: "bad_event", 11: "bad_event", 12: "heartbeat"}
    events = {r.offset: r for r in decode.valid_events(messages).collect()}
    assert sorted(events) == [1, 2, 10, 30]
    assert events[10].entity_key == "1|2" and events[10].product_count == 3
    assert events[2].op == "d" and events[2].category_name is None
    assert events[1].commit_ts == dt.datetime(2026, 3, 2, 0, 0)


def test_text_that_imitates_the_end_of_the_list(spark):
    """Made up: a valid event and the number that marks the end, inside a text or behind the event."""
    cat = "postgres.public.categories"
    inside = json.dumps(_payload("c", after={"category_id": 7, "category_name": f"A,{decode._LAST}]"}))
    behind = json.dumps(_payload("c", after={"category_id": 7, "category_name": "A"})) + f",{decode._LAST}] x"
    messages = spark.createDataFrame([_msg(cat, 1, inside.encode()), _msg(cat, 2, behind.encode())], MESSAGE_SCHEMA)
    assert [r.offset for r in decode.valid_events(messages).collect()] == [1]
    assert [(r.offset, r.reason) for r in decode.quarantined(messages).collect()] == [(2, "bad_json")]


def test_repeats_are_looked_for_only_after_the_shuffle(spark):
    rows = [_msg("postgres.public.categories", 1, _payload("d", before={"category_id": 7, "category_name": None}))] * 3
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    events = decode.valid_events(messages)
    assert events.count() == 1
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange") :]


def test_unusual_images_are_judged_by_their_own_columns(spark):
    """Made up: images with more columns than the table has, nulls in a few places, or a number that is too large."""
    cat, products = "postgres.public.categories", "postgres.public.products"
    product = {"category_id": 1, "manufacturer_id": 2, "product_id": 3, "product_name": "A", "product_picture_url": "u",
               "product_description": "d", "product_age_restriction": 18}
    rows = [
        _msg(cat, 1, _payload("c", after={"category_id": 7, "category_name": "Books", "more": {"category_id": "x"}})),
        _msg(cat, 2, _payload("c", after={"category_id": 7, "category_name": None})),
        _msg(cat, 3, _payload("d", before={"category_id": None, "category_name": None})),
        _msg(products, 4, _payload("c", after=product)),
        _msg(products, 5, _payload("c", after=product | {"product_age_restriction": 2**31})),
        _msg(products, 6, _payload("d", before=product | {"product_name": None})),
    ]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    assert sorted(r.offset for r in decode.valid_events(messages).collect()) == [1, 4, 6]
    assert {(r.offset, r.reason) for r in decode.quarantined(messages).collect()} == {(o, "bad_event") for o in (2, 3, 5)}


def test_repeats_are_removed_with_one_aggregate_for_all_columns(spark):
    events = decode.distinct_messages(decode.classify_messages(spark.createDataFrame([], MESSAGE_SCHEMA)))
    aggregate = next(line for line in events._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line)
    assert aggregate.count("first(") == 1


def test_jvm_compiles_the_decoding(spark, capsys):
    """The JVM runs methods of more than 8,000 bytes uncompiled, which doubles the time of a message."""
    decode.classify_messages(spark.createDataFrame([], MESSAGE_SCHEMA)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
