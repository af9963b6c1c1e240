"""Calls to an outside classifier: retries, halved batches, fallback rows and the log of answered batches."""

from __future__ import annotations

import json
import os

from ledgerlens.operators.classifier_calls import ask


def test_a_call_is_repeated_before_a_batch_is_divided():
    tries = []

    def call(rows):
        tries.append(len(rows))
        if len(tries) < 3:
            raise TimeoutError("made up for the test")
        return "[]"

    assert list(ask(call, [{"id": "A"}, {"id": "B"}], 3, 0.0)) == [(["A", "B"], "[]")] and tries == [2, 2, 2]
