"""Check the silver tables, panel and analyses against hand-computed values for four synthetic municipalities."""

import math

import pytest

from munipanel import Lake
from munipanel.plans.exploration.municipalities import zone_levels
from munipanel.plans.gold.panel import read_silver, store_layers
from munipanel.plans.questions import anomalies, connectivity
from munipanel.sources.raw import INDICATORS, read_sources
from tests.support import assert_rows, write_inputs

# Municipality code, mean score, students with internet (out of 40), zone, deprivations per person, net coverage.
MUNICIPALITIES = [
    ("1", 210, 0, "RURAL", 3, "50%"),
    ("2", 250, 10, "RURAL", 2, "60,0"),
    ("3", 330, 20, "URBANO", 1, "70"),
    ("4", 210, 30, "URBANO", 0, " 80 %"),
]
# Mean-centred scores are (-40, 0, 80, -40) and mean-centred internet access rates are (-3, -1, 1, 3) / 8.
EXPECTED_CORRELATION = 80 / math.sqrt(9600 * 20)


@pytest.fixture(scope="module")
def layers(spark, tmp_path_factory):
    exams = [
        {
            "estu_consecutivo": f"{code}-{i}",
            "periodo": "20202",
            "cole_cod_mcpio_ubicacion": code,
            "cole_depto_ubicacion": "Nariño" if i else "Other",
            "cole_area_ubicacion": zone,
            "fami_tieneinternet": "si" if i < n_with_internet else "No",
            "fami_tienecomputador": "Si" if i < 10 else None,
            "punt_global": str(score + (20 if i % 2 else -20)),
            "punt_matematicas": "60,5" if i < 10 else "50",
        }
        for code, score, n_with_internet, zone, *_ in MUNICIPALITIES
        for i in range(40)
    ]
    exams += [exams[0] | {"punt_global": score} for score in (None, "0", "500", "N/A")]
    base_row = {
        "ano": "2020",
        "cod_municipio": "001",
        "proveedor": "Telé",
        "velocidad_bajada": "10,5",
    }
    accesses = [
        base_row | {"segmento": "residencial", "no_de_accesos": "30"},
        base_row
        | {
            "segmento": "Corporativo",
            "no_de_accesos": "20",
            "proveedor": "TELE",
            "velocidad_bajada": "20",
        },
        base_row | {"no_de_accesos": "-1"},
        base_row | {"no_de_accesos": "5", "velocidad_bajada": "0"},
    ]
    persons = [
        {"cod_mpio": code, "hogar": "1", "grupo": group, "zona": zone, "fex": "1,5"}
        | {
            indicator: str(int(i < n_deprivations))
            for i, indicator in enumerate(INDICATORS)
        }
        for code, *_, n_deprivations, _ in MUNICIPALITIES
        for group, zone in (("a", "2"), ("B", "1"), ("Z", "1"))
    ]
    education = [
        {
            "ano": "2020",
            "codigo_municipio": code,
            "poblacion_5_16": school_age_population,
            "cobertura_neta": coverage,
        }
        for code, *_, coverage in MUNICIPALITIES
        for school_age_population in ("200", "0")
    ]
    input_dir = write_inputs(
        tmp_path_factory.mktemp("worked"),
        exam_results=exams,
        internet_accesses=accesses,
        survey_persons=persons,
        education_stats=education,
    )
    lake = Lake(spark, f"{input_dir}/lake")
    return store_layers(lake, read_sources(spark, input_dir)), read_silver(lake)


def test_silver_tables_match_expected_values(layers):
    _, silver = layers
    assert silver.exams.count() == 160
    exam_df = silver.exams.filter("estu_consecutivo = '4-2'")
    columns = [
        "ano",
        "cod_mpio",
        "cole_depto_ubicacion",
        "tiene_internet_bin",
        "rango_punt_global",
        "punt_matematicas",
    ]
    assert_rows(exam_df.select(columns), [(2020, "00004", "NARINO", 1, "BAJO", 60.5)])
    assert_rows(
        silver.accesses.select(
            "cod_mpio", "proveedor", "segmento", "velocidad_bajada", "num_accesos"
        ),
        [
            ("00001", "TELE", "RESIDENCIAL", 10.5, 30),
            ("00001", "TELE", "CORPORATIVO", 20.0, 20),
        ],
    )
    assert_rows(
        silver.survey.select(
            "n_personas",
            "n_hogares",
            "fex_total",
            "pct_rural",
            "pct_grupo_a",
            "idx_privacion",
        ),
        [
            (2, 1, 3.0, 0.5, 0.5, deprivation_index)
            for deprivation_index in (3.0, 2.0, 1.0, 0.0)
        ],
    )
    expected_coverage = [("00001", 0.5), ("00002", 0.6), ("00003", 0.7), ("00004", 0.8)]
    assert_rows(
        silver.education.select("cod_mpio", "cobertura_neta"), expected_coverage
    )


def test_panel_matches_expected_values(layers):
    panel, _ = layers
    constant_df = panel.select(
        "departamento",
        "n_estudiantes",
        "sd_punt_global",
        "avg_punt_matematicas",
        "pct_computador",
    )
    assert_rows(constant_df, [("NARINO", 40, 20.25, 52.63, 0.25)] * 4)
    assert_rows(
        panel.select(
            "cod_mpio",
            "avg_punt_global",
            "med_punt_global",
            "pct_internet",
            "total_accesos",
            "internet_gap",
        ),
        [
            ("00001", 210.0, 190, 0.0, 50, -0.25),
            ("00002", 250.0, 230, 0.25, None, None),
            ("00003", 330.0, 310, 0.5, None, None),
            ("00004", 210.0, 190, 0.75, None, None),
        ],
    )
    expected = {"Rural": (2, 230.0, 0.125), "Urbano/Mixto": (2, 270.0, 0.625)}
    assert_rows(
        zone_levels(panel),
        [
            (zone, year, *expected[zone])
            for zone in expected
            for year in ("2020", "ALL")
        ],
    )


def test_analysis_queries_match_expected_values(layers):
    panel, silver = layers
    assert_rows(
        connectivity.scores_by_internet(panel).drop("label"),
        [
            (2, 0.0, 1, 210.0, EXPECTED_CORRELATION),
            (3, 0.25, 1, 250.0, EXPECTED_CORRELATION),
            (4, 0.5, 2, 270.0, EXPECTED_CORRELATION),
        ],
    )
    assert_rows(
        connectivity.scores_by_zone_and_internet(panel),
        [
            ("Rural", 0, 1, 1, 0, None, 210.0, 250.0, None),
            ("Urbano/Mixto", 0, 0, 0, 2, None, None, None, 270.0),
        ],
    )
    assert_rows(
        connectivity.deprivation_at_equal_internet(panel).select("stratum", "n", "r"),
        [
            ("Q1", 0, None),
            ("Q2", 1, None),
            ("Q3", 1, None),
            ("Q4", 2, 1.0),
            ("ALL", 4, -EXPECTED_CORRELATION),
        ],
    )
    assert_rows(
        connectivity.contrast_internet_extremes(panel),
        [
            ("ALTA", 0.75, 1, 210.0, None, 0.75, 0.0, 0.0),
            ("BAJA", 0.0, 1, 210.0, None, 0.0, 3.0, 0.0),
        ],
    )
    # Mean-centred rural proportions are (1, 1, -1, -1) / 2.
    assert_rows(
        connectivity.rank_score_correlates(panel)
        .filter("r IS NOT NULL")
        .select("variable", "r"),
        [
            ("pct_internet", EXPECTED_CORRELATION),
            ("idx_privacion", -EXPECTED_CORRELATION),
            ("cobertura_neta", EXPECTED_CORRELATION),
            ("pct_rural_colegio", -40 / 9600**0.5),
        ],
    )
    assert_rows(
        connectivity.internet_by_coverage(panel),
        [
            (2, 1, 0.0, 210.0, 1.0, None),
            (3, 1, 0.25, 250.0, 1.0, None),
            (4, 2, 0.625, 270.0, 1.0, None),
        ],
    )
    maths_gap_df = connectivity.computer_gap(silver.exams).filter("gap IS NOT NULL")
    assert_rows(maths_gap_df, [("punt_matematicas", 120, 40, 50.0, 60.5, 10.5)])
    anomalies_df = anomalies.find_anomalies(panel).select(
        "cod_mpio", "internet_threshold", "score_threshold"
    )
    assert_rows(anomalies_df, [("00004", 0.5, 210.0)])
