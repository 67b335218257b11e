"""Shopper changelog jobs against a plain-Python replay of the versions."""

from __future__ import annotations

from logtide.plans import shoppers
from logtide.sources.topics import read_table

FIELDS = ["display_name", "email", "city", "tier"]


def _version_key(row):
    prof = row.profile
    fields = () if prof is None else tuple((getattr(prof, f) is not None, getattr(prof, f))
                                           for f in FIELDS)
    return (row.updated_at, prof is not None, fields)


def _profile(row):
    return None if row.profile is None else tuple(getattr(row.profile, f) for f in FIELDS)


def test_city_count_steps_replay(spark, sf_small):
    versions = read_table(spark, sf_small, "shoppers")
    current, counts, steps = {}, {}, []
    for row in sorted((r for r in versions.collect() if r.shopper_id is not None),
                      key=lambda r: (_version_key(r)[0], r.shopper_id, _version_key(r)[1:])):
        new = _profile(row)
        old = current.get(row.shopper_id)
        if new == old:
            continue
        current[row.shopper_id] = new
        old_city, new_city = (old[2] if old else None), (new[2] if new else None)
        if old_city == new_city:
            continue
        for city, d in ((old_city, -1), (new_city, 1)):
            if city is not None:
                counts[city] = counts.get(city, 0) + d
                steps.append((city, row.updated_at, row.shopper_id, counts[city]))
    got = shoppers.city_count_changelog_of(versions, rows_per_bucket=50).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(steps, key=repr)
    last = {}
    for city, _, _, n in sorted(steps, key=lambda s: (s[1], s[2])):
        last[city] = n
    per_city = dict(shoppers.shoppers_per_city_of(versions).collect())
    assert {c: n for c, n in last.items() if n} == per_city
