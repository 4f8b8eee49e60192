"""Edge cases for every audience rule. Each case makes one change to an eligible renter; contact data is synthetic."""

from datetime import timedelta

import pytest

from porchlight.operators.audience import (
    AudienceRules,
    get_latest_profiles,
    select_audience,
)
from porchlight.operators.audience_history import audiences_by_date
from porchlight.operators.scores import join_scores, passing_scores
from porchlight.sources.tables import create_parameter_df, read_audience_sources
from tests.support import (
    DEFAULT_PROFILE,
    RUN_DATE,
    DEFAULT_SEARCH,
    at,
    collect_rows,
    table,
    collect_values,
)

# Each case can override the profile or the third search event, or add suppression list rows.
INCLUDED_CASES = {
    "three identical searches": {},
    "first instant of the window": {"search": {"event_timestamp": at("01-26")}},
    "last instant of the window": {
        "search": {"event_timestamp": at("04-24 23:59:59.999999")}
    },
    "padded phone": {"profile": {"phone": " +999 "}},
    "junk phone": {"profile": {"phone": "n/a"}},
    "zero-width space is not white space": {"profile": {"phone": "\u200b"}},
    "login 31 days ago": {"profile": {"last_login": at("03-25 23:59:59.999999")}},
    "do-not-disturb ended yesterday": {
        "profile": {"dnd_until": at("04-24 23:59:59.999999")}
    },
    "no email": {"profile": {"email": None}},
}
EXCLUDED_CASES = {
    "page view": {"search": {"event_type": "page_view"}},
    "miscased search": {"search": {"event_type": "Search"}},
    "before the window": {"search": {"event_timestamp": at("01-25 23:59:59.999999")}},
    "on the run date": {"search": {"event_timestamp": at("04-25")}},
    "undated search": {"search": {"event_timestamp": None}},
    **{
        f"status {value}": {"profile": {"subscription_status": value}}
        for value in ("active", "Churned", None)
    },
    **{
        f"consent {value}": {"profile": {"sms_consent": value}}
        for value in (False, None)
    },
    **{
        f"phone {value!r}": {"profile": {"phone": value}}
        for value in (None, "", "  ", "\t\n", "\xa0\u2003\u3000")
    },
    "login 30 days ago": {"profile": {"last_login": at("03-26")}},
    "never logged in": {"profile": {"last_login": None}},
    "do-not-disturb ends today": {"profile": {"dnd_until": at("04-25")}},
    "suppressed": {"suppressions": [{}]},
    "suppressed twice": {"suppressions": [{"suppression_reason": "bounced"}] * 2},
    "suppressed in the future": {"suppressions": [{"suppressed_at": at("12-31")}]},
}


def make_source_tables(spark, cases, extra_profiles=()):
    activity = []
    profiles = list(extra_profiles)
    suppressions = [{"renter_id": None}]
    for renter_id, case in cases.items():
        key = {"renter_id": renter_id}
        activity += [
            key | DEFAULT_SEARCH,
            key | DEFAULT_SEARCH,
            key | DEFAULT_SEARCH | case.get("search", {}),
        ]
        profiles.append(key | DEFAULT_PROFILE | case.get("profile", {}))
        suppressions += [key | row for row in case.get("suppressions", [])]
    return (
        table(spark, "renter_activity", activity),
        table(spark, "renter_profiles", profiles),
        table(spark, "suppression_list", suppressions),
    )


def test_audience_rule_edge_cases(spark):
    audience = select_audience(
        *make_source_tables(spark, INCLUDED_CASES | EXCLUDED_CASES | {None: {}}),
        RUN_DATE,
    )
    by_renter = {row.renter_id: row for row in audience.collect()}
    assert sorted(by_renter) == sorted(INCLUDED_CASES)
    assert by_renter["padded phone"].phone == " +999 "
    assert by_renter["login 31 days ago"].days_since_login == 31
    assert {row.search_count for row in by_renter.values()} == {3}


@pytest.mark.parametrize(
    ("other_row", "chosen"),
    [
        ({"last_login": at("02-02"), "phone": "+9992"}, ("+9992", "a@example.com")),
        (
            {"last_login": at("02-02"), "phone": "+9992", "sms_consent": False},
            ("+9990000001", "a@example.com"),
        ),
        ({"phone": "+999", "email": "z@example.com"}, ("+999", "z@example.com")),
        ({"email": None}, ("+9990000001", "a@example.com")),
    ],
)
def test_selects_latest_eligible_profile(spark, other_row, chosen):
    tables = make_source_tables(
        spark, {"r": {}}, [{"renter_id": "r"} | DEFAULT_PROFILE | other_row]
    )
    assert collect_rows(select_audience(*tables, RUN_DATE), "phone", "email") == [
        chosen
    ]


def test_deduplicating_before_filtering_respects_withdrawn_consent(spark):
    opted_out_profile = (
        {"renter_id": "r"}
        | DEFAULT_PROFILE
        | {"last_login": at("02-02"), "sms_consent": False}
    )
    activity, profiles, suppressions = make_source_tables(
        spark, {"r": {}}, [opted_out_profile]
    )
    assert select_audience(
        activity, get_latest_profiles(profiles), suppressions, RUN_DATE
    ).isEmpty()


def test_date_range_matches_single_date_audiences_with_custom_rules(spark, data_root):
    rules = AudienceRules(
        status="active", inactive_days=7, window_days=10, min_searches=1
    ).by_email()
    tables = read_audience_sources(spark, str(data_root / "sf0.001"))
    days = [RUN_DATE - timedelta(days=days_ago) for days_ago in (30, 29, 28)]
    expected = [
        (day, *row)
        for day in days
        for row in collect_rows(select_audience(*tables, day, rules))
    ]
    assert (
        expected
        and collect_rows(audiences_by_date(*tables, days[0], days[-1], rules))
        == expected
    )


def test_uses_only_latest_run_date_score_for_model_version(spark):
    early = at("04-25")
    late = at("04-25 23:59:59")
    nan = float("nan")
    included = {
        "exactly the threshold": [(early, 0.3)],
        "rescored up": [(early, 0.1), (late, 0.9)],
        "tie": [(late, 0.1), (late, None), (late, nan), (late, 0.9)],
        "out of range": [(early, 1.25)],
    }
    excluded = {
        "just below": [(early, 0.29)],
        "rescored down": [(early, 0.9), (late, 0.1)],
        "rescored to null": [(early, 0.9), (late, None)],
        "rescored to NaN": [(early, 0.9), (late, nan)],
        "other days": [(at("04-24 23:59:59"), 0.9), (at("04-26"), 0.9)],
        "unscored": [],
    }
    rows = [
        {
            "renter_id": renter_id,
            "model_version": "v1",
            "scored_at": ts,
            "predicted_conversion_probability": value,
        }
        for renter_id, scores in (included | excluded).items()
        for ts, value in scores
    ]
    rows.append(rows[0] | {"renter_id": "unscored", "model_version": "v2"})
    audience = create_parameter_df(spark, zip(included | excluded), "renter_id string")
    filtered_scores = passing_scores(
        table(spark, "renter_send_scores", rows), RUN_DATE, "v1", 0.3
    )
    assert collect_values(
        join_scores(audience, filtered_scores), "renter_id"
    ) == sorted(included)
