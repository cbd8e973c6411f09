"""Messages that are not exactly one JSON object, made up for the test."""

from roadflow.functions.codec import decode_messages
from roadflow.operators.quality import split_messages

BROKEN = ['{"name":1}] junk', '{"name":1},{"name":2}', '{"name":1}]', '{"name":1},{"name":2}] x', '{"name":1} x', '[{"name":1}]', "",
          '{"name":1', "null", "7", '"text"', None]


def test_only_one_whole_object_is_decoded(spark):
    rows = [(i, t.encode() if t is not None else None) for i, t in enumerate([*BROKEN, ' {"name":8,"link":"A"} '])]
    messages = spark.createDataFrame([(v, 0, i, None) for i, v in rows], "value binary, partition int, offset long, timestamp timestamp")
    names = {r["offset"]: r["name"] for r in decode_messages(messages, "offset").collect()}
    assert names == {i: None for i in range(len(BROKEN))} | {len(BROKEN): 8}
    reasons = {r["offset"]: r["reason"] for r in split_messages(messages).collect()}
    assert reasons == {i: "not_json" for i in range(len(BROKEN))} | {len(BROKEN): "missing_field"}
