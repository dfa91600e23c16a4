"""Parsers against plain Python versions of the same rules on random strings."""

import random
import re
from decimal import Decimal



from studiobook.functions import clean_text, parse_booking_ref, parse_money

ALPHABET = "0123456789$PHphBKbk,.- \t\nxN/A"


def money_rule(s):
    if s is None:
        return None
    s = re.sub(r"^(\$|[Pp][Hh][Pp]) *", "", s).replace(",", "")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", s):
        return None
    value = Decimal(s).quantize(Decimal("0.01"))
    return value if abs(value) < Decimal(10) ** 16 else None


def ref_rule(s):
    if s is None:
        return None
    s = re.sub(r"^[Bb][Kk]-", "", s)
    return int(s) if re.fullmatch(r"[0-9]{1,18}", s) else None


def clean_rule(s):
    if s is None:
        return None
    v = re.sub(r"[ \t\r\n]+", " ", s).strip(" ")
    return None if v == "" or v.lower() in ("n/a", "na", "null", "none", "-", "tbd") else v


def test_parsers_match_plain_rules(spark):
    rnd = random.Random(99)
    values = ["".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 12)))
              for _ in range(3000)]
    values += ["$1,250.00", "PHP 12", "php  7.5", "-0.01", "1" * 17, "1" * 16, "BK-" + "9" * 18,
               "bk-0", " N/A ", "tbd", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", parse_money("v").alias("m"), parse_booking_ref("v").alias("r"),
                     clean_text("v").alias("c")).collect()
    for r in rows:
        assert r["m"] == money_rule(r["v"]), r
        assert r["r"] == ref_rule(r["v"]), r
        assert r["c"] == clean_rule(r["v"]), r
    assert sum(r["m"] is not None for r in rows) > 50
