"""The flagship count checked against a brute-force pandas computation on the smallest tables."""

import os
import re

import pandas as pd

from carelake.plans.orders import patient_order_counts
from carelake.sources.exports import ORDER_ALIASES

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009" \
     "\u200a\u2028\u2029\u202f\u205f\u3000"


def clean(v):
    if v is None:
        return None
    t = v.strip(WS)
    return None if t.lower() in ("", "nan", "none", "null") else t


def bind(header):
    hn = [h.strip(WS).lower() for h in header]
    out = {}
    for f, aliases in ORDER_ALIASES.items():
        keys = [a.lower() for a in aliases]
        idx = next((hn.index(k) for k in keys if k in hn), None)
        if idx is None:
            idx = next((i for i, h in enumerate(hn) if any(k in h for k in keys)), None)
        out[f] = idx
    return out


def brute_force(root):
    er = pd.read_parquet(os.path.join(root, "export_rows.parquet")).drop_duplicates(["source_file", "source_row"])
    recs = []
    for r in er.itertuples(index=False):
        b = bind(list(r.header))
        if b["order_number"] is None:
            continue
        cell = {f: (clean(r.cells[i]) if i is not None else None) for f, i in b.items()}
        name = cell["patient_name"]
        if name is None and (cell["patient_first_name"] or cell["patient_last_name"]):
            name = " ".join(x for x in (cell["patient_first_name"], cell["patient_last_name"]) if x)
        recs.append((r.source_file, r.source_row, cell["order_number"], name, cell["mrn"], cell["pdf_path"]))
    df = pd.DataFrame(recs, columns=["f", "r", "o", "n", "m", "p"])
    def key(s):
        return s.str.strip().str.lower().fillna("\0")
    df = df.assign(ko=key(df.o), kn=key(df.n), km=key(df.m)).sort_values(["f", "r"])
    df = df.drop_duplicates(["f", "ko", "kn", "km"])
    df = df[df.o.notna()]
    files = pd.read_parquet(os.path.join(root, "document_files.parquet"), columns=["path"]).path
    names = files.str.rsplit("/", n=1).str[-1]
    ext = names.map(lambda s: ("." + s.rsplit(".", 1)[1].lower()) if "." in s else "")
    files = sorted(files[(ext == ".pdf") & ~names.str.lower().str.endswith(".crdownload")])
    tokens = {}
    for p in files:
        stem = p.rsplit("/", 1)[-1].rsplit(".", 1)[0]
        runs = re.findall(r"[0-9]{3,}", stem)
        if runs:
            tok = max(runs, key=len)
            tokens.setdefault(tok, p)

    def has_doc(row):
        if row.p is not None and any(f == row.p or f.endswith("/" + row.p) for f in files):
            return True
        digits = re.sub(r"[^0-9]", "", row.o)
        return digits in tokens
    df = df.assign(doc=[has_doc(r) for r in df.itertuples()])
    df["key"] = [m.lower() if m is not None else (n.lower() if n is not None else "unknown patient")
                 for m, n in zip(df.m, df.n)]
    g = df.groupby("key").agg(orders=("o", "size"), documents=("doc", "sum")).reset_index()
    g = g.sort_values(["orders", "key"], ascending=[False, True]).reset_index(drop=True)
    g["rank"] = range(1, len(g) + 1)
    return {r.key: (int(r.orders), int(r.documents), int(r.rank)) for r in g.itertuples()}


def test_flagship_matches_brute_force(spark, smallest):
    got = {r.patient_key: (r.orders, r.documents, r.rank) for r in patient_order_counts(spark, smallest).collect()}
    assert got == brute_force(smallest)


def test_flagship_ranks_are_dense_and_has_documents_consistent(spark, smallest):
    rows = patient_order_counts(spark, smallest).collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
    assert all(r.has_documents == (r.documents > 0) for r in rows)
