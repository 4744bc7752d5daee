"""Small hand-built landing tables that pin the model's edge-case semantics.

All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from edumart.schemas import LANDING_SCHEMAS


def ts(s: str | None):
    return None if s is None else dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def _rows(name: str, rows: list[dict]) -> list[tuple]:
    fields = [f.name for f in LANDING_SCHEMAS[name].fields]
    return [tuple(r.get(f) for f in fields) for r in rows]


def base_tables() -> dict[str, list[dict]]:
    registry = [
        (1, "99.999.999/0001-99", "Extinta", "2024-01-01"),
        (1, "11.111.111/0001-11", "Ativa", "2024-06-01"),
        (2, "22222222000122", "Ativa", "2024-06-01"),
        (3, "03.333.333/0001-33", "Ativa", None),
        (4, None, "Ativa", "2024-06-01"),
        (5, "11111111000111", "Ativa", "2024-06-01"),
        (7, "11111111000111", "Ativa", "2024-06-01"),
        (8, "88888888000188", "Extinta", "2024-06-01"),
        (9, "99999999000199", "Ativa", "2024-06-01"),
    ]
    contracts = [
        ("11111111000111", "ENCERRADO"),
        ("11.111.111/0001-11", "EMRENOVACAO"),
        ("22.222.222/0001-22", "ENCERRADO"),
        ("22222222000122", "vigente"),
        ("88888888000188", None),
        (None, "VIGENTE"),
    ]
    institutions = [(1, "2019"), (1, "2023"), (1, "2024")] + [(i, "2024") for i in (2, 3, 4, 5, 6, 8)] + [(7, None)]
    courses = [
        (1, 10, "2023", 100),
        (1, 10, "2024", 150),
        (1, 11, "2022", 20),
        (1, 11, "2024", 40),
        (1, 12, "2023", 0),
        (1, 12, "2024", 10),
        (2, 20, "2024", 80),
        (3, 30, "2024", 500),
        (7, 70, None, 5),
        (1, 10, "2019", 60),
    ]
    return {
        "registry_snapshots": [
            {"cod_ies": c, "company_tax_id": t, "situacao_ies": s, "inserted_at": ts(a)} for c, t, s, a in registry
        ],
        "customer_contracts": [{"company_tax_id": t, "contract_status": s} for t, s in contracts],
        "census_institutions": [
            {"cod_ies": c, "nu_ano_censo": y, "qt_doc_exe": 10, "nome_ies": f"IES {c}", "sg_uf": "SP", "inserted_at": ts("2025-01-01")}
            for c, y in institutions
        ],
        "quality_index": [
            {"cod_ies": 1, "ano_igc": "2019", "igc_continuo": 2.5, "igc_faixa": 3, "inserted_at": ts("2025-01-01")},
            {"cod_ies": 1, "ano_igc": "2023", "igc_continuo": 3.5, "igc_faixa": 4, "inserted_at": ts("2025-01-01")},
        ],
        "group_membership": [
            {"cod_ies": 1, "group_code": "G1"},
            {"cod_ies": 3, "group_code": "G1"},
            {"cod_ies": 2, "group_code": "G2"},
            {"cod_ies": 8, "group_code": "G2"},
        ],
        "group_clusters": [{"group_code": "G1", "cluster_grupo": "A"}],
        "holding_clusters": [
            {"company_tax_id": "11111111000111", "cluster_mant": "H1"},
            {"company_tax_id": "22.222.222/0001-22", "cluster_mant": "H2"},
        ],
        "account_executives": [],
        "census_courses": [
            {
                "cod_ies": c,
                "co_curso": k,
                "nu_ano_censo": y,
                "qt_mat": m,
                "tp_modalidade_ensino": "Curso presencial",
                "co_cine_area_geral": "01",
                "sg_uf": "SP",
                "inserted_at": ts("2025-01-01"),
            }
            for c, k, y, m in courses
        ],
    }


def write_root(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write each table as ``<folder>/<name>.parquet`` with its declared schema."""
    for name, rows in tables.items():
        df = spark.createDataFrame(_rows(name, rows), LANDING_SCHEMAS[name])
        df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
