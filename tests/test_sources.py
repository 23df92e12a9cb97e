"""CSV readers with declared schemas, on small made-up files."""

from decimal import Decimal

import pytest

from vitrine.sources.csvfiles import read_event_exports, read_product_csv, stream_event_exports


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return str(path)


HEADER = "id_evento;id_usuario;tipo_evento;timestamp_registro;dados_origem_json\n"


def test_export_keeps_quotes_separators_and_spaces(spark, tmp_path):
    # Made-up export records for the test.
    text = HEADER + (
        'e1;U1 ;VIEW ;2024-03-01 10:00:00;"""{""""a"""": """"x;y""""}"""\n'
        'e2;;view;;\n'
        '"e3";u3;view;2024-03-01;"{""a"": 1}"\n'
        "e4;u4;view\n"
        "e5;u5;view;t;p;extra\n"
    )
    root = tmp_path / "landing"
    write(root / "tracker-00" / "2024-03-01" / "events_10.csv", text)
    rows = read_event_exports(spark, f"{root}/*/*/*.csv", str(root)).orderBy("event_id").collect()
    assert rows[0].payload == '"{""a"": ""x;y""}"'
    assert rows[0].user_id == "U1 " and rows[0].event_type == "VIEW "
    assert rows[1].user_id is None and rows[1].payload is None
    assert rows[2].event_id == "e3" and rows[2].payload == '{"a": 1}'
    assert rows[3].event_ts is None and rows[3].payload is None
    assert rows[4].payload == "p"
    assert {r.file_name for r in rows} == {"tracker-00/2024-03-01/events_10.csv"}


def test_export_with_another_header_is_an_error(spark, tmp_path):
    path = write(tmp_path / "x.csv", "id;user;type;ts;payload\ne1;u1;view;t;p\n")
    with pytest.raises(Exception):
        read_event_exports(spark, path).collect()


def test_product_csv_types_and_text(spark, tmp_path):
    # Made-up products for the test.
    text = (
        "id_produto,nome_produto,categoria,preco_reais\n"
        'P1,"Caneca ""Café"", grande",Cozinha,1.005\n'
        "P2,Mesa,Eletrônicos,199.995\n"
        'P3,Cadeira,,"12,5"\n'
        "P4,Sofá,Casa,sob consulta\n"
        "P5,Tapete,Casa,\n"
    )
    rows = read_product_csv(spark, write(tmp_path / "p.csv", text)).orderBy("product_id").collect()
    assert rows[0].product_name == 'Caneca "Café", grande' and rows[0].price == Decimal("1.01")
    assert rows[1].category == "Eletrônicos" and rows[1].price == Decimal("200.00")
    assert rows[2].category is None and rows[2].price is None
    assert rows[3].price is None and rows[4].price is None


def test_several_tasks_share_a_large_file_without_line_breaks(spark, work):
    path = f"{work}/events.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("id_evento;id_usuario;tipo_evento;timestamp_registro;dados_origem_json\n")
        f.writelines(f'{i};U{i};visualizar_produto;2024-01-01;"{{""id_produto"": ""P;{i}""}}"\n' for i in range(5000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        shared, whole = (read_event_exports(spark, path, multiline=m) for m in (False, True))
        assert shared.rdd.getNumPartitions() > 3 and whole.rdd.getNumPartitions() == 1
        assert shared.count() == 5000 and shared.exceptAll(whole).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_task_lists_many_export_files(spark, tmp_path):
    """Made-up export records for the test."""
    tasks, landing = 4 * spark.sparkContext.defaultParallelism, f"{tmp_path}/landing"
    for i in range(tasks + 40):
        write(tmp_path / "landing" / f"{i}.csv", HEADER + f"{i};u;t;;\n")
    query = (stream_event_exports(spark, landing, landing).writeStream.format("noop")
             .option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup(str(query.runId)) for s in status.getJobInfo(job).stageIds]
    assert sum(p["numInputRows"] for p in query.recentProgress) == tasks + 40
    assert stages and max(s.numTasks for s in stages) <= tasks
