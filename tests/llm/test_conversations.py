"""Places in reply order, when threads are long and rows repeated."""

from collections import defaultdict

from starmart.llm.quotations import reply_order


def test_positions_in_long_threads(spark):
    # Made-up chat turns: a chain of replies, many replies to one message, and repeated rows.
    rows = [(1, 0, "user", "start of the chain")] + [(1, t, "user", f"> line {t - 1}\nline {t}" if t > 1 else "> start of the chain\nline 1") for t in range(1, 40)]
    rows += [(2, 0, "user", "asked by one")] + [(2, t, "user", f"> asked by one\nanswer {t}") for t in range(1, 300)]
    rows += [(2, 7, "user", "> asked by one\nanswer 7")] * 5 + [(3, 0, "user", "alone")]
    found = reply_order(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    assert len(found) == len(rows)
    threads = defaultdict(list)
    for r in found:
        threads[r.conv_id, r.thread].append(r)
    assert {k: len(v) for k, v in threads.items()} == {(1, 0): 40, (2, 0): 305, (3, 0): 1}
    for thread in threads.values():
        thread.sort(key=lambda r: r.position)
        assert [r.position for r in thread] == list(range(1, len(thread) + 1))
        assert [(r.depth, r.turn) for r in thread] == sorted((r.depth, r.turn) for r in thread)
