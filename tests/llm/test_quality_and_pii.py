"""Quality rules and personal data against direct computations on made-up rows."""

from __future__ import annotations

import re

from wardline.llm import pii, quality_rules


def prose(n, salt):
    return " ".join(f"w{salt}x{i}" for i in range(n))


def test_measures_and_verdicts(spark):
    twice = " ".join(["one two three four five six seven eight nine"] * 2)
    texts = [None, "", f"{twice}\n{prose(40, 'é')}\t# <b>", "a\nb\na\n\n\na ", prose(19, 1), prose(20, 1), "z " * 50]
    rows = [(i, t, "small", 1) for i, t in enumerate(texts)]
    menu = prose(25, "menu")
    rows += [(100 + i, f"{menu}\n{prose(30, i)}" if i < 40 else f" {menu.upper()}\nown{i}", "big", 1) for i in range(80)]
    rows += [(300 + i, prose(30, "copy"), "big", 1) for i in range(60)] + [(400, prose(30, 9), None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int").repartition(3)
    found = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    assert len(found) == len(rows)
    for i, t, _, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(words[j : j + 8]) for j in range(len(words) - 7)]
        repeated = {k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(j, j + 8)}
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", t or ""))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert all(found[100 + i].kept == (i < 40) for i in range(80)), "menus alone are no documents"
    assert all(found[300 + i].kept for i in range(60)), "copies of a text are not boilerplate"
    assert found[400].kept
    assert quality_rules.judge_documents(docs.limit(0)).count() == 0


def test_near_copies_are_not_boilerplate(spark):
    body = [prose(12, f"line{i}y") for i in range(12)]
    rows = [(i, "\n".join([*body, f"edit{i}"]), "site") for i in range(60)]
    rows += [(100 + i, prose(30, i), "site") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    found = quality_rules.judge_documents(docs).collect()
    assert len(found) == 120 and all(r.kept and not r.n_common_words for r in found)


def luhn(d):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def base_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    out = []
    for rank, (kind, p) in enumerate(patterns.items(), 1):
        for m in re.finditer(p, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((m.start(), rank, m.end(), kind))
    return sorted(out)


def test_fixed_patterns_and_contexts(spark):
    # Addresses and numbers are invented for the test.
    texts = [
        None, "", "é日 x.y@a-b.example.com, a@b.co_x@y.zz a@b @c.de 1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255",
        "10.0.0.1 0.0.0.0 192.168.0.7 000.00.0.256",
        "4111 1111-1111 1111 4111111111111112 +1 (017) 555-7713. +12 +1234567890123456 ++49 30 1234567 5",
        "9" * 30_000, "a" * 30_000, "1." * 9_000, "a@" * 5_000, "+1" + " ()" * 9_000,
    ]
    cards = [c for c in (f"41111111{i:08d}" for i in range(300)) if luhn(c)][:12]
    texts += [f"Payment by\nmember card no {c}, thanks" for c in cards]
    texts += ["your Card  no 4111222233334445 is blocked", "order 4111222233334446 shipped"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string").repartition(3)
    found = {r.doc_id: r for r in pii.find_identifiers(docs).collect()}
    for i, t, _ in rows:
        assert [(s.start, s.rank, s.end, s.kind) for s in found[i].base] == base_spans(t), t and t[:80]
    extra = {i: [texts[i][s.start : s.end] for s in r.spans if s not in r.base] for i, r in found.items()}
    assert {i: x for i, x in extra.items() if x} == {len(texts) - 2: ["4111222233334445"]}
    assert pii.find_identifiers(docs.limit(0)).count() == 0


def test_a_number_is_never_an_address_and_rows_keep_their_own_spans(spark):
    # Addresses and numbers are made up.
    rows = [(i, f"Please contact us at name{i}@mail.example today", "x") for i in range(20)]
    rows += [(100, "Please contact us at 5551234567 today", "x"), (None, "call +49 30 1234567", "x"), (None, "ip 10.0.0.1", "x")]
    rows += [(101, "a@b.example and c@d.example", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    found = pii.find_identifiers(docs).collect()
    spans = sorted((r.doc_id or 0, [(s.kind, s.start, s.end) for s in r.spans]) for r in found if r.doc_id is None or r.doc_id >= 100)
    two = (101, [("email", 0, 11), ("email", 16, 27)])
    assert spans == [(0, [("ip", 3, 11)]), (0, [("phone", 5, 19)]), (100, []), two, two]


def test_very_many_addresses_in_one_text(spark):
    text = " ".join(f"n{i:06d}@x.example" for i in range(100_000))
    found = pii.find_identifiers(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert len(found.base) == 100_000
    assert (found.base[-1].start, found.base[-1].end) == (len(text) - 17, len(text))
