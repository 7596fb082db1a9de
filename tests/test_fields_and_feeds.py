"""Field changes by a plain loop; change feed, purge and restored states by reference SQL."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal

import pytest

from stagemerge.jobs import outreach, upkeep, upkeep_sql
from tests.conftest import assert_same_bag, data_dir, duck_views


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("function,reference", [
    (upkeep.publish_change_feed, upkeep_sql.CHANGE_FEED_SQL),
    (upkeep.purge_deleted_entities, upkeep_sql.PURGED_ARCHIVE_SQL),
], ids=["publish_change_feed", "purge_deleted_entities"])
def test_matches_reference_sql(spark, folder, function, reference):
    path = data_dir(folder)
    assert assert_same_bag(function(spark, path), duck_views(path), reference) > 0


def test_changed_keys_get_their_newest_state(spark):
    path = data_dir("odd")
    changed = (outreach.filter_change_ops(spark, path).select("id", "client_id").distinct())
    restored = upkeep.restore_newest_state(spark, path)
    assert assert_same_bag(restored.join(changed, ["id", "client_id"], "left_semi"),
                           duck_views(path), upkeep_sql.NEWEST_STATES_SQL) > 0
    in_order = outreach.apply_batches_in_order(spark, path)
    others = [Counter(map(tuple, rows.join(changed, ["id", "client_id"], "left_anti")
                          .select(*in_order.columns).collect())) for rows in (restored, in_order)]
    assert others[0] == others[1]


def plain_fields(text):
    """Fields of a JSON object with exact numbers; None if it is not one or repeats a name."""
    def once(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError
        return dict(pairs)
    try:
        found = json.loads(text, object_pairs_hook=once, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


# Made-up texts, some of them broken on purpose.
TEXTS = ['{"a":1}', '{"a":1.0,"b":null}', '{"a":1e0}', '{"a":10000000}', '{"a":1.0E7}', '{"a":"1.0"}',
         '{"c":{"z":1.50,"b":[2e0,"2.0"]}}', '{"c":{"b":[2,"2.0"],"z":1.5}}', '{"a":"say \\"1.0\\""}',
         '{}', '', '{"a":', '[1]', '3', 'null', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}',
         '{"a":1}] x', '{"a":1},0] x', '{"a":1,"a":2}', '{"a":{"b":1,"b":2}}', "{'a':1}"]
