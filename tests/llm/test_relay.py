from math import isqrt

import pyarrow as pa

from lanewise.llm.relay import MESSAGE, SCHEMA, Relay, unpack


def outgoing(sender, n):
    """A message from one block to each of n parts."""
    return pa.Table.from_pylist([{"part": part, "block": sender, "hashes": f"{sender}>{part}".encode()} for part in range(n)], SCHEMA)


def test_rows_of_a_task_grow_with_the_root_of_the_tasks():
    for n in (100, 10_000):
        messages = outgoing(7, n)
        packets = Relay(isqrt(n)).send(messages, "part", messages)
        assert packets.num_rows == isqrt(n)
        assert unpack(packets).equals(messages)


def test_every_message_arrives_once(spark):
    n = 30
    relay = Relay(isqrt(n))

    def send(origin):
        return relay.send(outgoing(origin["block"][0].as_py(), n), "part", origin)

    def receive(packets):
        messages = relay.receive(packets)
        return pa.table({"part": messages["part"], "rows": pa.array([packets.num_rows] * messages.num_rows, pa.int64()), "text": messages["hashes"].cast(pa.string())})

    blocks = spark.range(n).selectExpr("cast(id as int) as block")
    packets = relay.pass_on(blocks.groupBy("block").applyInArrow(send, MESSAGE), "part")
    found = packets.groupBy("part").applyInArrow(receive, "part int, rows long, text string").collect()
    assert sorted(r.text for r in found) == sorted(f"{a}>{b}" for a in range(n) for b in range(n))
    assert all(r.text.endswith(f">{r.part}") and r.rows == n // isqrt(n) for r in found)


def test_nothing_to_send():
    assert Relay(5).send(outgoing(1, 0), "part", outgoing(1, 1)).num_rows == 0
    assert unpack(outgoing(1, 0)).num_rows == 0
