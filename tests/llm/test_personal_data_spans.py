"""Fixed patterns of personal data: the same spans as plain patterns, in linear time; contexts are whole words."""
import random
import re
import time

from modaflow.llm.contextual_pii import find_personal_data, fixed_spans

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_spans_equal_plain_patterns():
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choices(rng.choice(["a@.b-_ ", "12.5 ", "a1@._%+-é "]), k=rng.randint(1, 40)))
        mails = [(m.start(), m.end()) for m in EMAIL.finditer(text)]
        addresses = [(m.start(), m.end()) for m in IP.finditer(text) if all(int(part) <= 255 for part in m[0].split("."))]
        found = fixed_spans(text)
        assert [(start, end) for start, kind, end in found if kind == 0] == mails, text
        assert [(start, end) for start, kind, end in found if kind == 1] == addresses, text


def test_very_long_runs_take_linear_time():
    began = time.process_time()
    for text in ("1" * 1_000_000, "a" * 1_000_000, "a" * 500_000 + "@" + "b" * 500_000, "@" * 300_000, "a@" * 300_000, "1." * 3 + "1" * 900_000):
        assert fixed_spans(text) == []
    assert time.process_time() - began < 60


def test_identifiers_in_brackets_are_found_by_their_context(spark):
    # Made-up addresses: eight known ones in brackets, and one written in another way in the same place.
    texts = [f"please write to (user{i}@site{i}.example.com), our office" for i in range(8)] + ["please write to (user_z(at)site), our office"]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {row.doc_id: [texts[row.doc_id][span.start:span.end] for span in row.spans] for row in rows}
    assert spans[8] == ["user_z(at)site"] and spans[3] == ["user3@site3.example.com"]
