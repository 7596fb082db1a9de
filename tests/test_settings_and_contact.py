"""Settings-driven and contact preference runs against their reference SQL."""

from __future__ import annotations

import pytest

from stagemerge.jobs import contact, contact_sql, settings, settings_sql
from stagemerge.spec import SpecError
from tests.conftest import assert_same_bag, data_dir, duck_views

EXACT = [
    (settings.validate_settings, settings_sql.SETTINGS_CHECKS_SQL, ["sf0.01", "odd"]),
    (settings.resolve_settings, settings_sql.RESOLVED_SETTINGS_SQL, ["sf0.01", "odd"]),
    (settings.check_spec_against_tables, settings_sql.MISSING_TABLE_COLUMNS_SQL, ["sf0.01", "odd"]),
    (settings.apply_from_settings, settings_sql.TARGET_AFTER_BY_ID_APPLY_SQL, ["sf0.01", "odd"]),
    (contact.custom_latest_per_key, contact_sql.LATEST_CONTACT_CHANGES_SQL, ["sf0.01"]),
    (contact.apply_custom_spec, contact_sql.CONTACTS_AFTER_APPLY_SQL, ["sf0.01"]),
]
CASES = [(f, s, folder) for f, s, folders in EXACT for folder in folders]


@pytest.mark.parametrize("function,reference,folder", CASES,
                         ids=[f"{f.__name__}-{d}" for f, _, d in CASES])
def test_matches_reference_sql(spark, function, reference, folder):
    path = data_dir(folder)
    assert_same_bag(function(spark, path), duck_views(path), reference) >= 0


def test_ties_on_both_orders_resolve_to_one_of_the_tied_changes(spark):
    path = data_dir("odd")
    got = contact.custom_latest_per_key(spark, path)
    con = duck_views(path)
    con.register("got_rows", got.toArrow())
    # every chosen change is among its id's changes with the greatest (change time, load time)
    bad = con.execute("""
        WITH eligible AS (SELECT * FROM stg_contact_preference
                          WHERE change_ts_ms IS NOT NULL AND op IN ('+I', '+U', '-D')),
        best AS (SELECT id, max(change_ts_ms) AS ts FROM eligible GROUP BY id),
        best_load AS (SELECT e.id, e.change_ts_ms, max(e.loaded_at) AS loaded
                      FROM eligible e JOIN best b ON e.id = b.id AND e.change_ts_ms = b.ts
                      GROUP BY e.id, e.change_ts_ms)
        SELECT count(*) FROM got_rows g
        WHERE NOT EXISTS (SELECT 1 FROM best_load b WHERE b.id = g.id
                          AND b.change_ts_ms = g.change_ts_ms AND b.loaded = g.loaded_at)
        """).fetchall()[0][0]
    ids = con.execute("""SELECT count(DISTINCT id) FROM stg_contact_preference
                         WHERE change_ts_ms IS NOT NULL AND op IN ('+I', '+U', '-D')""").fetchall()
    assert bad == 0 and got.count() == ids[0][0]


@pytest.mark.parametrize("name", ["broken_missing_keys", "broken_audit_listed", "no_such_run"])
def test_invalid_or_missing_settings_are_rejected_before_reading_data(spark, name):
    with pytest.raises(SpecError, match=f"Error in {name}"):
        settings.spec_for(spark, data_dir("sf0.01"), name)


def test_upper_case_keys_resolve_to_the_same_description(spark):
    upper = settings.spec_for(spark, data_dir("sf0.01"), "apply_outreach_event_upper_keys")
    plain = settings.spec_for(spark, data_dir("sf0.01"), "apply_outreach_event_changes")
    assert upper.keys == plain.keys == ("id", "client_id")
    assert upper.columns == plain.columns
