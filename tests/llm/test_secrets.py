"""Secret scans of texts with credentials that are made up for the tests."""

from __future__ import annotations

import random
import re
import string

from offerline.llm import secret_scan

WORDS = "the harbour was quiet when letters arrived from Lisbon, and nobody in the OFFICE remembered sending them".split()


def prose(rng, n=60):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "ing", "s.", "er"]) for _ in range(n))


def test_short_and_letters_only_keys_are_found_without_a_keyword(spark):
    rng = random.Random(3)
    short = lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=10))
    letters = lambda: "".join(rng.choices(string.ascii_letters, k=26))
    rows = [(i, f"{prose(rng)} password: {short()} and token = {letters()} {prose(rng)}") for i in range(150)]
    rows += [(1000 + i, prose(rng, 200) + f" call 555-{rng.randrange(1000, 9999)} on 2026-03-{i % 28 + 1:02}") for i in range(200)]
    rows += [(2000, f"{prose(rng)} hK7vQ2mXz9 {prose(rng)}"), (2001, f"{prose(rng)}\n(qZtLmWcRxYpKvBnDsGhJfTaQeU) {prose(rng)}")]
    got = {r["doc_id"]: r["secrets"] for r in secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s["kind"], s["value"]) for s in got[2000]] == [("format", "hK7vQ2mXz9")]
    assert [(s["kind"], s["value"]) for s in got[2001]] == [("format", "qZtLmWcRxYpKvBnDsGhJfTaQeU")]
    assert not any(got[1000 + i] for i in range(200))
    assert all([s["kind"] for s in got[i]] == ["assign", "assign"] for i in range(150))


def test_known_forms_match_plain_searches():
    """Random strings of pieces that make, break and overlap the known forms."""
    rng = random.Random(9)
    pieces = ["token", "API_KEY", "apikey", '"', "'", " ", " ", ":", "=", "AKIA", "AKIA" + "B7" * 8, "0123456789abcdef", "ab12cd34", "Passwd", "-", "x.y/z+", "ſecret", "\n"]
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    total = 0
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=25))
        want = [(m.start(), "assign", m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
        want += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        want.sort(key=lambda s: (s[0], secret_scan.KINDS.index(s[1])))
        found = secret_scan.known_secrets(text)
        assert [(s, k, e) for s, e, k, _ in found] == want
        apart = [m.span() for m in secret_scan.TOKEN.finditer(text) if not any(s < m.end() and m.start() < e for s, _, e in want)]
        assert [t[:2] for t in secret_scan.tokens_apart(text, found)] == apart
        total += len(want)
    assert total > 1000
