"""Readers of checkout folders, on files the tests write."""

import os
import tempfile

from fleetlens.operators import manifests
from fleetlens.sources import documents


def _write(path, text, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode) as handle:
        handle.write(text)


def test_checkout_reader_keeps_hidden_files(spark):
    root = tempfile.mkdtemp()
    _write(os.path.join(root, "dom", "tests", "browser.toml"), '["a.js"]\nskip-if = ["os == \'win\'"]\n')
    _write(os.path.join(root, "dom", "_hidden", "_x.toml"), "[b.js]\n[c.js]\n")
    _write(os.path.join(root, ".github", "y.toml"), "[z]\n")
    _write(os.path.join(root, "node_modules", "m.toml"), "[z]\n")
    _write(os.path.join(root, "ci", "test-sets.yml"), "s:\n  - xpcshell\n")
    _write(os.path.join(root, "top.toml"), "[t]\n")
    _write(os.path.join(root, "bad", "bad.toml"), b"[caf\xe9.js]\n", mode="wb")
    files = documents.read_checkout(spark, root, "rev1")
    paths = {r["path"]: r["content"] for r in files.collect()}
    assert set(paths) == {"dom/tests/browser.toml", "dom/_hidden/_x.toml", ".github/y.toml",
                          "node_modules/m.toml", "ci/test-sets.yml", "top.toml", "bad/bad.toml"}
    assert "\ufffd" in paths["bad/bad.toml"]
    totals = {r["suite"]: r["tests"] for r in manifests.manifest_suite_totals(files).collect()}
    assert totals == {"mochitest-browser-chrome": 1, "_x": 2, "top": 1, "bad": 1}


def test_manifests_of_several_checkouts(spark):
    root = tempfile.mkdtemp()
    for name in ("r1/a/_x/.b.toml", "r1/top.toml", "r2/top.toml", "r1/.github/y.toml", "r1/a/node_modules/m.toml",
                 "r2/old.gitless/z.toml", "r2/a/upper.TOML", "r2/a/empty.toml"):
        _write(os.path.join(root, name), ("" if "empty" in name else f"# é {name}\r\n[t]\n\n").encode(), mode="wb")
    found = {(r["revision"], r["path"]): r["content"] for r in documents.read_manifests(spark, root).collect()}
    assert found == {("r1", "a/_x/.b.toml"): "# é r1/a/_x/.b.toml\r\n[t]\n\n", ("r1", "top.toml"): "# é r1/top.toml\r\n[t]\n\n",
                     ("r2", "top.toml"): "# é r2/top.toml\r\n[t]\n\n", ("r2", "a/empty.toml"): ""}


def test_scan_partitioned_and_preview(spark, data_root):
    from fleetlens.sources.tables import scan_partitioned
    from fleetlens.sources.writers import preview

    base = os.path.join(data_root, "sf0.01")
    df = scan_partitioned(spark, base, "task_runs", "2026-02-01", "2026-02-07")
    days = {r[0] for r in df.select("submission_date").distinct().collect()}
    assert days and all("2026-02-01" <= str(d) <= "2026-02-07" for d in days)
    assert preview(df, 5).count() == 5 and preview(df, 0).count() == df.count()
