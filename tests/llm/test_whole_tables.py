"""Queries over whole tables, every column compared with plain Python."""

import re

import numpy as np
import pandas as pd
import pytest

from tidemark.llm import queries


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_page_verdicts(spark, tables):
    got = {r.page_id: r for r in queries.judge_page_urls(spark, tables).collect()}
    pages = pd.read_parquet(f"{tables}/pages.parquet")
    assert len(got) == len(pages)
    for page_id, url in zip(pages["page_id"], pages["url"], strict=True):
        host, path = re.match(r"(?s)(?:.*?://([^/?#]*)([^?#]*))?", url or "").groups(default="")
        host = host.lower()
        fits = []
        for site in queries.SITE_VERDICTS:
            site_host, slash, site_path = site.partition("/")
            if f".{host}".endswith(f".{site_host}") and path.startswith(slash + site_path):
                fits.append(site)
        rule = max(fits, key=len, default=None)
        r = got[page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        unwanted = {"ads", "bets", "casino", "pills", "spam", "adult", "porn", "xxx"} & set(re.split("[.-]", host))
        assert r.verdict == (queries.SITE_VERDICTS[rule] if rule else "block" if unwanted else "allow")


def test_whitened_embeddings(spark, tables):
    got = queries.whiten_embeddings(spark, tables).toPandas()
    table = pd.read_parquet(f"{tables}/embeddings.parquet").dropna(subset=["embedding"])
    finite = table["embedding"].map(lambda v: np.isfinite(np.asarray(v, float)).all())
    table = table[finite]
    x = np.floor(np.stack(table["embedding"]).astype(float) * 1024).astype(np.int64) + 100000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    want = (x - sums / n) @ axes / np.sqrt(values)
    assert len(got) == 8 * n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    deviation = dict(zip(table["vec_id"], ((n * x - sums) ** 2).sum(axis=1), strict=True))
    assert (got["deviation"] == got["vec_id"].map(deviation)).all()
    wide = got.pivot(index="vec_id", columns="component", values="whitened").loc[table["vec_id"]].to_numpy()
    # an axis may point either way, but the same way for all rows
    assert np.allclose(wide * np.sign((wide * want).sum(axis=0)), want, atol=1e-7)
    share = got.groupby("component")["explained"].first()
    assert np.allclose(share, values / np.trace(np.cov(x.T.astype(float), bias=True)))
