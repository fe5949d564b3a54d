"""The command line on the smallest extracts: lookups, sync, worklist export, decisions and upkeep."""

from __future__ import annotations

import os
import uuid

from wardflow.cli import main
from wardflow.plans import sync as S
from wardflow.sources.store import Store, work_root


def test_command_line_round_trip(spark, data_dir, capsys):
    extracts = os.path.join(data_dir, "sf0.001")
    root = f"{work_root(spark)}/wardflow-tests/{uuid.uuid4().hex}"
    store = f"{root}/store"
    assert main(["lookups", "--extracts", extracts, "--store", store]) == 0
    assert main(["sync", "--extracts", extracts, "--store", store, "--on-orphan", "quarantine"]) == 0
    assert main(["edits", "--extracts", extracts, "--store", store]) == 0
    assert main(["worklist", "--extracts", extracts, "--store", store, "--out", f"{root}/worklist"]) == 0
    spark.createDataFrame([(1, "Nein")], "patient_id long, decision string").write.parquet(f"{root}/saved")
    assert main(["save", "--decisions", f"{root}/saved", "--store", store]) == 0
    assert main(["release", "--store", store]) == 0
    assert main(["fold", "--store", store]) == 0
    out = capsys.readouterr().out
    assert '"entity": "scores"' in out and '"pending":' in out
    s = Store(spark, store)
    assert s.exists("decisions") and s.exists("admissions_quarantine")
    assert s.read("decisions", S.DECISIONS).where("patient_id = 1").first().decision == "Nein"
    assert s.parts("scores") == 1
    assert spark.read.parquet(f"{root}/worklist").count() == s.read("patients", S.PATIENTS).count()
