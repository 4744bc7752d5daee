"""Declared schemas, output column lists and measure families.

Every landing table is read with an explicit schema; nothing is inferred.  The
census column names are the public census vocabulary and are kept as published.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
BOOL = T.BooleanType()
DATE = T.DateType()
TIMESTAMP = T.TimestampType()

# Blend contract shared by the two marts.
KEYS = ["cod_ies", "nu_ano_censo"]

CURRENT_YEAR = "2024"


def mart_years(current_year: str, n_years: int = 5) -> tuple[str, ...]:
    """The census years a mart exposes: ``current_year`` and those before it, oldest first."""
    return tuple(str(int(current_year) - n) for n in reversed(range(n_years)))


MART_YEARS = mart_years(CURRENT_YEAR)

# Default owner used by the institution mart when no assignment exists.
DEFAULT_EXECUTIVE = "Account Exec — Region X"

# Contract statuses that make a customer active: in force and renewing.
ACTIVE_CONTRACT_STATUSES = ("VIGENTE", "EMRENOVACAO")

# Customer statuses, best first.
STATUS_ORDER = ("ACTIVE", "INACTIVE", "NEVER")


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# ---------------------------------------------------------------- institutions
INSTITUTION_LIBRARY_FLAGS = [
    "in_acesso_portal_capes",
    "in_acesso_outras_bases",
    "in_assina_outra_base",
    "in_repositorio_institucional",
    "in_busca_integrada",
    "in_servico_internet",
    "in_participa_rede_social",
    "in_catalogo_online",
]
INSTITUTION_COUNTS = [
    "qt_periodico_eletronico",
    "qt_livro_eletronico",
    "qt_tec_total",
    "qt_doc_exe",
    "qt_doc_ex_femi",
    "qt_doc_ex_masc",
    "qt_doc_ex_mest",
    "qt_doc_ex_dout",
]
INSTITUTION_IDENTITY = [
    "nu_ano_censo",
    "cod_ies",
    "nome_ies",
    "sg_ies",
    "sg_uf",
    "municipio",
    "cat_administrativa",
    "organizacao_academica",
    "ds_endereco_ies",
    "ds_numero_endereco_ies",
    "ds_complemento_endereco_ies",
    "no_bairro_ies",
    "nu_cep_ies",
]
INSTITUTION_SCHEMA = _struct(
    [(c, LONG if c == "cod_ies" else STRING) for c in INSTITUTION_IDENTITY]
    + [(c, BOOL) for c in INSTITUTION_LIBRARY_FLAGS]
    + [(c, LONG) for c in INSTITUTION_COUNTS]
    + [("inserted_at", TIMESTAMP)]
)

# -------------------------------------------------------------------- registry
REGISTRY_SCHEMA = _struct(
    [
        ("cod_ies", LONG),
        ("nome_ies", STRING),
        ("sigla_ies", STRING),
        ("cod_mantenedora", LONG),
        ("razao_social", STRING),
        ("company_tax_id", STRING),
        ("data_criacao_ies", DATE),
        ("tipo_credenciamento", STRING),
        ("categoria", STRING),
        ("cat_administrativa", STRING),
        ("natureza_juridica", STRING),
        ("organizacao_academica", STRING),
        ("situacao_ies", STRING),
        ("sinalizacoes_vigentes", STRING),
        ("telefone", STRING),
        ("sitio", STRING),
        ("email", STRING),
        ("representante_legal", STRING),
        ("reitor_dirigente_principal", STRING),
        ("inserted_at", TIMESTAMP),
    ]
)

# The registry columns that staging attaches to current-year census rows only.
GATED_REGISTRY_COLUMNS = [
    "cod_mantenedora",
    "razao_social",
    "company_tax_id",
    "data_criacao_ies",
    "tipo_credenciamento",
    "categoria",
    "natureza_juridica",
    "situacao_ies",
    "sinalizacoes_vigentes",
    "telefone",
    "sitio",
    "email",
    "representante_legal",
    "reitor_dirigente_principal",
]

# ---------------------------------------------------------------- quality index
QUALITY_SCHEMA = _struct(
    [
        ("cod_ies", LONG),
        ("ano_igc", STRING),
        ("igc_continuo", DOUBLE),
        ("igc_faixa", LONG),
        ("inserted_at", TIMESTAMP),
    ]
)

# --------------------------------------------------------------------- courses
COURSE_KEYS_AND_NAME = ["cod_ies", "nu_ano_censo", "co_curso", "no_curso"]
COURSE_CLASSIFICATION = [
    "tp_grau_academico",
    "tp_nivel_academico",
    "tp_modalidade_ensino",
    "tp_dimensao",
    "tp_categoria_administrativa",
    "tp_organizacao_academica",
    "tp_rede",
    "in_gratuito",
]
COURSE_AREA = [
    "co_cine_rotulo",
    "no_cine_rotulo",
    "co_cine_area_geral",
    "no_cine_area_geral",
    "co_cine_area_especifica",
    "no_cine_area_especifica",
    "co_cine_area_detalhada",
    "no_cine_area_detalhada",
]
COURSE_GEOGRAPHY = [
    "co_regiao",
    "no_regiao",
    "co_uf",
    "sg_uf",
    "no_uf",
    "co_municipio",
    "no_municipio",
    "in_capital",
]
COURSE_OFFER_COUNTS = [
    "qt_curso",
    "qt_vg_total",
    "qt_vg_total_presencial",
    "qt_vg_total_ead",
    "qt_inscrito_total",
    "qt_inscrito_total_presencial",
    "qt_inscrito_total_ead",
    "qt_insc_proc_seletivo",
    "qt_insc_vg_nova",
    "qt_insc_vg_remanesc",
    "qt_insc_vg_prog_especial",
]

# Student stages of the census: intake, enrolled, graduated.
STAGES = ("ing", "mat", "conc")

# Breakdown families of each stage: the category suffixes of qt_<stage>_<category>.
STUDENT_FAMILIES: dict[str, tuple[str, ...]] = {
    "gender": ("fem", "masc"),
    "age": ("0_17", "18_24", "25_29", "30_34", "35_39", "40_49", "50_59", "60_mais"),
    "race": ("branca", "preta", "parda", "amarela", "indigena", "cornd"),
    "program": ("deficiente", "apoio_social", "ativ_extracurricular", "mob_academica"),
    "financing": (
        "financ",
        "financ_reemb",
        "financ_reemb_outros",
        "financ_nreemb",
        "financ_nreemb_outros",
        "fies",
        "rpfies",
        "nrpfies",
        "prounii",
        "prounip",
    ),
    "school": ("procescpublica", "procescprivada", "procnaoinformada"),
    "reservation": ("reserva_vaga", "rvredepublica", "rvetnico", "rvpdef", "rvsocial_rf", "rvoutros"),
}

# Intake-only families: former-student intake and the selection route.
INTAKE_SELECTION = (
    "proc_seletivo",
    "vestibular",
    "enem",
    "avaliacao_seriada",
    "selecao_simplifica",
    "outro_tipo_selecao",
    "outra_forma",
    "vg_nova",
    "vg_remanesc",
    "vg_prog_especial",
)

COURSE_STATUS_COUNTS = [
    "qt_aluno_deficiente",
    "qt_apoio_social",
    "qt_ativ_extracurricular",
    "qt_mob_academica",
    "qt_sit_trancada",
    "qt_sit_desvinculado",
    "qt_sit_transferido",
    "qt_sit_falecido",
]


def _stage_columns(stage: str) -> list[str]:
    """Measure columns of one stage in census file order."""
    p = f"qt_{stage}"
    cols = [p, f"{p}_presencial", f"{p}_ead"]
    for family in ("gender", "age", "race", "program"):
        cols += [f"{p}_{c}" for c in STUDENT_FAMILIES[family]]
    if stage == "ing":
        cols.append("qt_ing_egr")
        cols += [f"qt_ing_{c}" for c in INTAKE_SELECTION]
    for family in ("financing", "school", "reservation"):
        cols += [f"{p}_{c}" for c in STUDENT_FAMILIES[family]]
    return cols


COURSE_MEASURES = (
    COURSE_OFFER_COUNTS
    + [c for s in STAGES for c in _stage_columns(s)]
    + COURSE_STATUS_COUNTS
)

COURSE_DESCRIPTIVE = COURSE_KEYS_AND_NAME + COURSE_CLASSIFICATION + COURSE_AREA + COURSE_GEOGRAPHY

# The 184 course mart columns, and the landing table adds the load time.
COURSE_MART_COLUMNS = COURSE_DESCRIPTIVE + COURSE_MEASURES
COURSE_COLUMNS = COURSE_MART_COLUMNS + ["inserted_at"]


def _course_type(name: str) -> T.DataType:
    if name in ("cod_ies", "co_curso") or name.startswith("qt_"):
        return LONG
    if name.startswith("in_"):
        return BOOL
    if name == "inserted_at":
        return TIMESTAMP
    return STRING


COURSE_SCHEMA = _struct([(c, _course_type(c)) for c in COURSE_COLUMNS])

# Headline course columns returned by the course queries (the full width is written).
COURSE_HEADLINE = COURSE_DESCRIPTIVE + [
    "qt_curso",
    "qt_vg_total",
    "qt_inscrito_total",
    "qt_ing",
    "qt_ing_egr",
    "qt_mat",
    "qt_conc",
    "inserted_at",
]

# ------------------------------------------------------------- commercial feeds
CONTRACTS_SCHEMA = _struct([("company_tax_id", STRING), ("contract_status", STRING)])
GROUP_MEMBERSHIP_SCHEMA = _struct([("cod_ies", LONG), ("group_code", STRING)])
GROUP_CLUSTERS_SCHEMA = _struct([("group_code", STRING), ("cluster_grupo", STRING)])
HOLDING_CLUSTERS_SCHEMA = _struct([("company_tax_id", STRING), ("cluster_mant", STRING)])
EXECUTIVES_SCHEMA = _struct([("group_code", STRING), ("executivo", STRING)])
CONTRACT_TERMS_SCHEMA = _struct(
    [("contract_id", LONG), ("company_tax_id", STRING), ("product_line", STRING), ("start_date", DATE), ("end_date", DATE)]
)
SUCCESSIONS_SCHEMA = _struct([("cod_ies", LONG), ("successor_cod_ies", LONG), ("ano_sucessao", STRING)])

# Landing table name -> declared schema.
LANDING_SCHEMAS: dict[str, T.StructType] = {
    "census_institutions": INSTITUTION_SCHEMA,
    "census_courses": COURSE_SCHEMA,
    "registry_snapshots": REGISTRY_SCHEMA,
    "quality_index": QUALITY_SCHEMA,
    "customer_contracts": CONTRACTS_SCHEMA,
    "group_membership": GROUP_MEMBERSHIP_SCHEMA,
    "group_clusters": GROUP_CLUSTERS_SCHEMA,
    "holding_clusters": HOLDING_CLUSTERS_SCHEMA,
    "account_executives": EXECUTIVES_SCHEMA,
    "contract_terms": CONTRACT_TERMS_SCHEMA,
    "institution_successions": SUCCESSIONS_SCHEMA,
}

COMMERCIAL_FEEDS = [
    "customer_contracts",
    "group_membership",
    "group_clusters",
    "holding_clusters",
    "account_executives",
]

# ---------------------------------------------------------------- output lists
STAGE_INSTITUTION_COLUMNS = (
    INSTITUTION_IDENTITY
    + GATED_REGISTRY_COLUMNS
    + INSTITUTION_LIBRARY_FLAGS
    + INSTITUTION_COUNTS
)

MARKET_INSTITUTION_COLUMNS = [
    "group_code",
    "executivo",
    "cluster_grupo",
    "cluster_mant",
    "vendor_customer_status",
    "situacao_ies",
    "cod_ies",
    "nome_ies",
    "company_tax_id",
    "igc_continuo",
    "igc_faixa",
    "cod_mantenedora",
    "razao_social",
    "data_criacao_ies",
    "tipo_credenciamento",
    "categoria",
    "cat_administrativa",
    "natureza_juridica",
    "organizacao_academica",
    "telefone",
    "sitio",
    "email",
    "representante_legal",
    "reitor_dirigente_principal",
    "sinalizacoes_vigentes",
    "nu_ano_censo",
    "ds_endereco_ies",
    "ds_numero_endereco_ies",
    "ds_complemento_endereco_ies",
    "no_bairro_ies",
    "nu_cep_ies",
    "municipio",
    "sg_uf",
] + INSTITUTION_LIBRARY_FLAGS + INSTITUTION_COUNTS
