"""Channel rules: every label, precedence and NULL handling."""

from journey_attribution.functions.channels import DEFAULT_CHANNELS, channel

CASES = [
    ("CPC", "x", "Brand_US", "Paid_Search_Brand"),
    ("ppc", "x", "generic", "Paid_Search_Generic"),
    ("cpc", "x", "", "Paid_Search_Other"),
    ("organic", "youtube", None, "Organic_Search"),
    ("display", "x", "prospecting", "Display_Prospecting"),
    ("cpm", "x", "re-marketing", "Display_Retargeting"),
    ("banner", "x", "video", "Display_Other"),
    ("social", "YouTube", "prospecting", "Video"),
    ("social", "x", "prospecting", "Paid_Social_Prospecting"),
    ("social", "x", "retargeting", "Paid_Social_Retargeting"),
    ("social", "x", "spring", "Paid_Social_Other"),
    ("email", "(direct)", None, "Direct"),
    ("referral", "x", None, "Referral"),
    ("email", "x", None, "Email"),
    ("affiliates", "x", "spring", "Other_Advertising"),
    (None, None, None, "Unmatched_Channel"),
    ("cpc", "x", "nonbrand_generic", "Paid_Search_Brand"),
    ("cpc", "x", None, "Other_Advertising"),
    ("display", "x", None, "Unmatched_Channel"),
    ("social", "x", None, "Unmatched_Channel"),
    (None, "(Direct)", None, "Unmatched_Channel"),
]


def test_default_rules(spark):
    df = spark.createDataFrame([(k, *c[:3]) for k, c in enumerate(CASES)],
                               "k int, mkt_medium string, mkt_source string, mkt_campaign string")
    got = {r["k"]: r["channel"] for r in df.select("k", channel().alias("channel")).collect()}
    for k, case in enumerate(CASES):
        assert got[k] == case[3], case
    assert {c[3] for c in CASES} == set(DEFAULT_CHANNELS)


def test_custom_rules(spark):
    from pyspark.sql import functions as F

    def rules(m, s, c):
        return [(F.lower(F.trim(m)) == "cpc", "Search")]
    df = spark.createDataFrame([(" CPC ", None, None), ("email", None, None)], "mkt_medium string, mkt_source string, mkt_campaign string")
    got = sorted(r[0] for r in df.select(channel(rules=rules, fallback="Other")).collect())
    assert got == ["Other", "Search"]
