"""Marketing channel rules.

A rule list is an ordered sequence of (condition, label) pairs; the first
condition that holds names the channel, and a fallback label covers the rest.
Rules fold into one chained CASE expression, which stays inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sixteen labels the default rules produce, in rule order.
DEFAULT_CHANNELS = (
    "Paid_Search_Brand",
    "Paid_Search_Generic",
    "Paid_Search_Other",
    "Organic_Search",
    "Display_Prospecting",
    "Display_Retargeting",
    "Display_Other",
    "Video",
    "Paid_Social_Prospecting",
    "Paid_Social_Retargeting",
    "Paid_Social_Other",
    "Direct",
    "Referral",
    "Email",
    "Other_Advertising",
    "Unmatched_Channel",
)
FALLBACK_CHANNEL = "Unmatched_Channel"

# Lower-cased media of paid search, display, and all advertising media.
SEARCH_MEDIA = ("cpc", "ppc")
DISPLAY_MEDIA = ("display", "cpm", "banner")
ADVERTISING_MEDIA = ("cpc", "ppc", "cpv", "cpa", "affiliates")
# Campaign words that mark retargeting.
RETARGET_WORDS = ("retargeting", "re-targeting", "remarketing", "re-marketing")

Rule = tuple[Column, str]
RuleBuilder = Callable[[Column, Column, Column], Sequence[Rule]]


def _has_any(c: Column, words: Sequence[str]) -> Column:
    cond = c.contains(words[0])
    for w in words[1:]:
        cond = cond | c.contains(w)
    return cond


def default_rules(medium: Column, source: Column, campaign: Column) -> list[Rule]:
    """The default ordered rules over raw medium, source and campaign.

    Matching is on lower-cased text without trimming; "has" is a substring
    test.  A NULL input fails every test on it, so a NULL campaign skips the
    "other" rules of search, display and social and falls through.  Only the
    direct rule looks at the source as written.
    """
    m, s, c = F.lower(medium), F.lower(source), F.lower(campaign)
    search = m.isin(*SEARCH_MEDIA)
    display = m.isin(*DISPLAY_MEDIA)
    social = m == "social"
    prospect = c.contains("prospect")
    retarget = _has_any(c, RETARGET_WORDS)
    return [
        (search & c.contains("brand"), "Paid_Search_Brand"),
        (search & c.contains("generic"), "Paid_Search_Generic"),
        (search & c.isNotNull(), "Paid_Search_Other"),
        (m == "organic", "Organic_Search"),
        (display & prospect, "Display_Prospecting"),
        (display & retarget, "Display_Retargeting"),
        (display & c.isNotNull(), "Display_Other"),
        (_has_any(c, ("video", "youtube")) | _has_any(s, ("video", "youtube")), "Video"),
        (social & prospect, "Paid_Social_Prospecting"),
        (social & retarget, "Paid_Social_Retargeting"),
        (social & c.isNotNull(), "Paid_Social_Other"),
        (source == "(direct)", "Direct"),
        (m == "referral", "Referral"),
        (m == "email", "Email"),
        (m.isin(*ADVERTISING_MEDIA), "Other_Advertising"),
    ]


def fold_rules(rules: Sequence[Rule], fallback: str) -> Column:
    """First matching rule wins; a NULL condition counts as not matching.

    Labels become path steps and column names, so others than identifiers are refused.
    """
    check_labels([*(label for _, label in rules), fallback])
    if not rules:
        return F.lit(fallback)
    expr = F.when(rules[0][0], F.lit(rules[0][1]))
    for cond, label in rules[1:]:
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(fallback))


def channel(medium: Column | str = "mkt_medium", source: Column | str = "mkt_source",
            campaign: Column | str = "mkt_campaign", rules: RuleBuilder = default_rules,
            fallback: str = FALLBACK_CHANNEL) -> Column:
    """Channel label of each row under a rule list (the default one unless given)."""
    cols = [F.col(x) if isinstance(x, str) else x for x in (medium, source, campaign)]
    return fold_rules(rules(*cols), fallback)


def check_labels(labels: Sequence[str], reserved: Sequence[str] = ()) -> None:
    """Labels become path steps and column names: require identifiers."""
    for label in labels:
        if not label.isidentifier():
            raise ValueError(f"channel label {label!r} is not an identifier")
        if label in reserved:
            raise ValueError(f"channel label {label!r} clashes with a column name")
