"""Invoice files to raw rows, batch ingest without repeats, and atomic layer writes."""

from __future__ import annotations

import datetime

import pytest
from ledgerlens.session import new_work_dir
from ledgerlens.sources.layers import EmptyContentError, LayerStore

UPLOAD_DDL = "upload_id long, file_name string, uploaded_at timestamp, content string"
T0 = datetime.datetime(2026, 1, 20, 12, 0, 0)

# Invoice texts made up for the tests.
MAIN = ("Data;Estabelecimento;Portador;Valor;Parcela\n"
        "01/12/2025;LOJA ALFA;ANA;R$ 1.200,00;1 de 3\n"
        "02/12/2025;  padaria beta ;ANA;58,00;-\n"
        "\n"
        "03/12/2025;PAGAMENTO FATURA;ANA;-R$ 1.500,00;\n")
COMMA_BOM = ("﻿\"date\",\"merchant\",\"amount\",\"installment\",\"notes\"\r\n"
             "2025-12-04,\"MERCADO, CENTRO\",\"1.234,56\",1/3,x\r\n")
HEADER_ONLY = "data;estabelecimento;valor\n"


def uploads(spark, rows):
    return spark.createDataFrame(rows, UPLOAD_DDL)


def test_replace_is_atomic_and_refuses_empty(spark):
    store = LayerStore(spark, new_work_dir(spark, "test-replace"))
    store.create()
    silver = spark.createDataFrame([(1, "A")], "line_id long, id string")
    store.replace("silver", silver)
    with pytest.raises(EmptyContentError):
        store.replace("silver", silver.limit(0))
    assert [r.line_id for r in store.read("silver").collect()] == [1]
    failing = silver.selectExpr("line_id", "raise_error('boom') AS id")
    with pytest.raises(Exception):
        store.replace("silver", failing)
    assert [r.line_id for r in store.read("silver").collect()] == [1]
