"""Conversations that others continue, against a plain comparison of all of them."""

from __future__ import annotations

import random

from basketflow.llm.conversations import chat_texts


def test_only_the_longest_logs_stay(spark):
    # Made-up chat turns from few wordings, so that many conversations begin or end alike.
    rng = random.Random(5)
    logs = {k: tuple((rng.choice(("user", "assistant")), rng.choice(("a", "b"))) for _ in range(rng.choice((1, 1, 2, 3, 4, 6)))) for k in range(400)}
    logs |= {1000 + k: logs[k][:2] for k in range(50)}
    rows = [(k, 10 * i, *turn) for k, turns in logs.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    got = chat_texts(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    continued = {turns[:n] for turns in logs.values() for n in range(1, len(turns))}
    first = {turns: min(k for k, t in logs.items() if t == turns) for turns in logs.values() if turns not in continued}
    assert 50 < len(first) < 300
    assert {r["conv_id"]: r["text"] for r in got} == {
        k: "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns) for turns, k in first.items()}
