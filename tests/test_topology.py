"""Map decoding against a small case worked by hand and a Python decoder."""

import json

from pyspark.sql import functions as F

from sanitas.operators import topology as TP
from sanitas.sources.raw import TOPOLOGIES, read_raw


def _doc(arcs, rings, scale=(0.5, 0.5), translate=(0, 0)):
    geoms = [{"type": "Polygon", "arcs": [r], "properties": {"Nome da Região": f"R{i}", "Descrição da Região": "d"}}
             for i, r in enumerate(rings)]
    return json.dumps({"type": "Topology", "objects": {"regioes": {"type": "GeometryCollection", "geometries": geoms}},
                       "arcs": arcs, "transform": {"scale": list(scale), "translate": list(translate)}})


def _docs(spark, rows):
    return spark.createDataFrame([(name, 1, text, None) for name, text in rows], TOPOLOGIES)


def test_small_ring_forwards_and_backwards(spark):
    arcs = [[[0, 0], [4, 0], [0, 4]], [[4, 4], [-4, 0], [0, -4]]]
    docs = _docs(spark, [("a.json", _doc(arcs, [[0, 1], [-2, -1]])), ("broken.json", _doc(arcs, [[0, 1]])[:40])])
    parsed = TP.parse_documents(docs)
    assert {r.arquivo: r.readable for r in parsed.collect()} == {"a.json": True, "broken.json": False}
    pts = TP.rings(parsed).orderBy("geometry_index", "vertex_index").collect()
    ring0 = [(p.x, p.y) for p in pts if p.geometry_index == 0]
    assert ring0 == [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0), (0.0, 0.0)]
    ring1 = [(p.x, p.y) for p in pts if p.geometry_index == 1]
    assert ring1 == ring0[::-1]
    metrics = {r.geometry_index: r for r in TP.ring_metrics(TP.rings(parsed)).collect()}
    assert metrics[0].closed and metrics[0].n_points == 5 and metrics[0].signed_area == 4.0
    assert metrics[1].signed_area == -4.0
    adj = TP.adjacency(parsed).collect()
    assert [(r.geometry_a, r.geometry_b, r.n_shared_arcs) for r in adj] == [(0, 1, 2)]


def test_rings_match_python_decoder(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = read_raw(spark, "topologias", folder)
    expected = {}
    for row in docs.select("arquivo", "conteudo").collect():
        try:
            d = json.loads(row.conteudo)
        except ValueError:
            continue
        (sx, sy), (tx, ty) = d["transform"]["scale"], d["transform"]["translate"]
        decoded = []
        for arc in d["arcs"]:
            x = y = 0
            pts = []
            for dx, dy in arc:
                x, y = x + dx, y + dy
                pts.append((x * sx + tx, y * sy + ty))
            decoded.append(pts)
        for gi, g in enumerate(d["objects"]["regioes"]["geometries"]):
            for ri, ring in enumerate(g["arcs"]):
                out = []
                for k, ref in enumerate(ring):
                    pts = decoded[ref] if ref >= 0 else decoded[~ref][::-1]
                    out.extend(pts if k == 0 else pts[1:])
                for vi, p in enumerate(out):
                    expected[(row.arquivo, gi, ri, vi)] = p
    got = {(r.arquivo, r.geometry_index, r.ring_index, r.vertex_index): (r.x, r.y)
           for r in TP.rings(TP.parse_documents(docs)).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k][0] - v[0]) < 1e-9 and abs(got[k][1] - v[1]) < 1e-9 for k, v in expected.items())
    assert TP.parse_documents(docs).where(~F.col("readable")).count() >= 1
