"""Connected structures checked against brute-force versions computed in plain Python."""

import os

import pandas as pd

from shelterlens import jobs


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in parent}


def test_staff_components_match_union_find(spark, sf001):
    tr = pd.read_parquet(os.path.join(sf001, "exam_treatment.parquet"))
    tr = tr.dropna(subset=["performed_by", "assistant_id"])
    tr = tr[tr.performed_by != tr.assistant_id]
    comp = _components(zip(tr.performed_by.astype(int), tr.assistant_id.astype(int)))
    got = {r.staff_id: (r.component_id, r.size) for r in jobs.staff_team_components(spark, sf001).collect()}
    sizes = pd.Series(list(comp.values())).value_counts().to_dict()
    assert got == {v: (c, sizes[c]) for v, c in comp.items()}


def test_outbreak_clusters_match_all_pairs(spark, sf001):
    codes = pd.read_parquet(os.path.join(sf001, "code_list.parquet"))
    cond = codes[codes.code_set == "condition"].set_index("code_id").label.to_dict()
    locs = codes[codes.code_set == "location"].set_index("code_id").label.to_dict()
    groups = {"Diarrhea": "diarrhea", "Diarrhea, acute, nonspecific": "diarrhea",
              "Diarrhea and vomiting, acute, nonspecific": "diarrhea", "Kennel cough": "uri", "URI, feline": "uri",
              "Parvovirus, canine": "parvo", "Parvovirus, feline, suspected": "parvo",
              "Parvovirus, feline, confirmed": "parvo", "Panleukopenia, feline, suspected": "parvo",
              "Panleukopenia, feline, confirmed": "parvo", "Ringworm, confirmed": "ringworm"}
    ec = pd.read_parquet(os.path.join(sf001, "exam_condition.parquet"))
    ec["disease"] = ec.condition_id.map(cond).map(groups)
    cases = ec.dropna(subset=["disease"]).groupby(["animal_id", "disease"]).created_at.min().reset_index()
    lh = pd.read_parquet(os.path.join(sf001, "location_history.parquet")).drop_duplicates()
    lh = lh.sort_values(["animal_id", "updated_at", "location_id"])
    place = []
    for r in cases.itertuples():
        rows = lh[(lh.animal_id == r.animal_id) & (lh.updated_at <= r.created_at)]
        place.append(rows.location_id.iloc[-1] if len(rows) else None)
    cases["location_id"] = place
    cases = cases.dropna(subset=["location_id"])
    cases = cases[cases.location_id.map(locs) != "Fosters"]
    pairs = []
    for (_, _), g in cases.groupby(["disease", "location_id"]):
        items = list(g.itertuples())
        for i, a in enumerate(items):
            for b in items[i + 1:]:
                if abs((a.created_at.normalize() - b.created_at.normalize()).days) <= 14:
                    pairs.append(((a.disease, a.animal_id), (b.disease, b.animal_id)))
    comp = _components(pairs)
    expected = {}
    for node, root in comp.items():
        expected.setdefault(root, set()).add(node)
    want = set()
    for members in expected.values():
        ids = {m[1] for m in members}
        if len(ids) >= 2:
            for d, a in members:
                want.add((d, min(ids), a))
    got = {(r.disease, r.cluster_id, r.animal_id) for r in jobs.outbreak_clusters(spark, sf001).collect()}
    assert want and got == want


def test_components_of_a_long_path(spark):
    from shelterlens.operators.graph import connected_components

    path = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (950, 950)], "a long, b long")
    groups = {r.vertex: r.component for r in connected_components(path, "a", "b").collect()}
    assert groups == {i: 0 for i in range(301)} | {900: 900, 901: 900, 950: 950}
