"""Jobs over the message log on hand-made cases and against brute force."""

from __future__ import annotations

import compare
from campaignstar.streaming import messages as streams
from rows import D, message, messages, ts

DAY = D(2025, 3, 3)


def test_journeys_are_the_same_for_any_order_batching_and_restart(spark, scratch):
    files = [
        [message(1, "open", ts(DAY, 9)), message(1, "open", ts(DAY, 9)), message(1, "SENT", ts(DAY, 1)), message(2, "click", ts(DAY, 20))],
        [message(1, "open", ts(DAY, 9)), message(1, "open", ts(DAY, 11)), message(1, "sent", ts(DAY, 10)), message(3, None)],
        [message(1, "sent", None), message(1, "open", ts(DAY, 9), email=None), message(2, "open", None), message(2, "open", None)],
    ]
    utc = [t.replace(tzinfo=None) for t in (ts(DAY, 10), ts(DAY, 9), ts(DAY, 20))]
    want = {(1, 1, 10, utc[0], utc[1], None, None, 3): 1, (2, 1, 10, None, None, utc[2], None, 1): 1}
    for n, order in enumerate([(0, 1, 2), (2, 0, 1), (1, 2, 0)]):
        root = f"{scratch}/{n}"
        for step, i in enumerate(order):
            messages(spark, files[i]).coalesce(1).write.parquet(f"{root}/in/part-{step}")
            if n % 2 or step == 2:  # every other case runs after each file
                found = streams.streaming_message_journeys(spark, f"{root}/in/*", f"{root}/out", files_per_batch=1 + n % 3)
        assert compare.spark_rows(found) == want, order


def test_a_changed_message_is_published_again(spark, scratch):
    messages(spark, [message(1), message(2)]).coalesce(1).write.parquet(f"{scratch}/in/a")
    streams.streaming_message_journeys(spark, f"{scratch}/in/*", f"{scratch}/out")
    messages(spark, [message(2, "open")]).coalesce(1).write.parquet(f"{scratch}/in/b")
    streams.streaming_message_journeys(spark, f"{scratch}/in/*", f"{scratch}/out")
    published = spark.read.parquet(f"{scratch}/out/journeys").groupBy("message_id").count().collect()
    assert {r.message_id: r["count"] for r in published} == {1: 1, 2: 2}
