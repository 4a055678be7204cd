"""Table differences, shared copies and repaired records."""

import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from paysift.plans import versions
from paysift.sources import tables

KEY = b"an invented key for this test"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_differences_keep_their_laws(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    old, new = tables.store_prior(spark, base), tables.store(spark, base)
    diff = versions.stored_table_diff(spark, base).cache()
    n = {r.change: r["count"] for r in diff.groupBy("change").count().collect()}
    assert new.count() == old.count() + n["added"] - n["removed"] and n["changed"] > 0
    assert versions.table_diff(new, new).count() == 0
    back = versions.table_diff(new, old)
    swapped = diff.select("transaction_id", F.expr("decode(change, 'added', 'removed', 'removed', 'added', change)").alias("change"), "changed_columns",
                          *(F.col(f"{a}_{c}").alias(f"{b}_{c}") for c in versions.VALUES for a, b in (("new", "old"), ("old", "new"))))
    assert back.exceptAll(swapped).count() == swapped.exceptAll(back).count() == 0


def test_tokens_are_keyed_hashes(spark, small):
    stored = tables.store(spark, small)
    out = versions.pseudonymised_export(spark, small, KEY)
    assert out.columns[-4:] == ["grid_lat", "grid_lon", "user_token", "phone_token"]
    emails = {r.transaction_id: (r.email, r.phone_number) for r in stored.collect()}
    token = lambda text: hmac.new(KEY, text.encode(), hashlib.sha256).hexdigest()
    rows = out.collect()
    assert len(rows) == len(emails)
    assert all((r.user_token, r.phone_token) == (token("email:" + emails[r.transaction_id][0]), token("phone:" + emails[r.transaction_id][1])) for r in rows)
    other = versions.pseudonymised(stored, KEY + b"!").select("user_token").distinct()
    assert other.join(out, "user_token").count() == 0
    assert not any(KEY.decode() in str(v) for r in rows for v in r)
    with pytest.raises(ValueError):
        versions.pseudonymised(stored, b"short")
