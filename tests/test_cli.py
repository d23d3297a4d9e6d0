"""The command-line entry point runs the report, refresh and landing jobs."""

import os
import uuid

from funnelab.cli import main
from funnelab.operators.report import experiment_report
from funnelab.sources.store import read_events

from conftest import sf_dir


def test_report_command_publishes(spark, scratch, capsys):
    name = f"funnelab_test.cli_{uuid.uuid4().hex[:8]}"
    assert main(["report", "--tables", sf_dir("0.001"), "--results", name,
                 "--location", os.path.join(scratch, "r"), "--kappa-scope", "experiment", "--missing", "zero"],
                spark=spark) == 0
    assert "published" in capsys.readouterr().out
    from funnelab.spec import DEFAULT_SPEC

    want = experiment_report(read_events(spark, sf_dir("0.001")), DEFAULT_SPEC.replace(kappa_scope="experiment", missing="zero"))
    assert sorted(tuple(r) for r in spark.table(name).collect()) == sorted(tuple(r) for r in want.collect())


def test_land_command(spark, scratch):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    src = os.path.join(scratch, "src")
    spark.read.parquet(os.path.join(sf_dir("0.001"), "review_messages.parquet")).write.parquet(src)
    assert main(["land", "--source", src, "--out", out, "--checkpoint", ck], spark=spark) == 0
    from funnelab.streaming.landing import read_landing

    assert read_landing(spark, out).count() == spark.read.parquet(src).count()


def test_refresh_command(spark, scratch):
    landed, csv = os.path.join(scratch, "landed"), os.path.join(scratch, "csv")
    os.makedirs(landed)
    os.makedirs(csv)
    # Made-up landed review and CSV export.
    with open(os.path.join(landed, "w.txt"), "w") as fh:
        fh.write('{"event_uuid":"j1","event_name":"review_written","experiment_uuid":"x","experiment_group":"A",'
                 '"user_uuid":"a1","event_ts":"2024-01-02T00:00:00Z"}\n')
    with open(os.path.join(csv, "e.csv"), "w") as fh:
        fh.write("event_uuid,event_name,experiment_uuid,experiment_group,user_uuid,event_ts\n"
                 + "".join(f"c{i},homepage_viewed,x,{'AB'[i % 2]},u{i},2024-01-02 00:00:00\n" for i in range(8))
                 + "".join(f"p{i},product_viewed,x,{'AB'[i % 2]},u{i},2024-01-02 00:00:00\n" for i in range(0, 8, 3)))
    events = f"funnelab_test.cli_events_{uuid.uuid4().hex[:8]}"
    results = f"funnelab_test.cli_results_{uuid.uuid4().hex[:8]}"
    assert main(["refresh", "--landed", landed, "--csv", csv, "--events", events, "--results", results,
                 "--location", os.path.join(scratch, "r"), "--quarantine", os.path.join(scratch, "q")], spark=spark) == 0
    assert spark.table(events).count() == 12
    # pv2pa has rows too: product viewers without a cart step score 0 under the default rule.
    assert sorted(r["metric_name"] for r in spark.table(results).collect()) == ["hv2pv", "pv2pa"]
