"""Edge-case rows for every raw table. All data, including the corrupt files and responses, is synthetic."""

import json
from datetime import datetime

from munipanel.sources.raw import ACCESS_COLUMNS, INDICATORS

NOON = datetime(2025, 3, 5, 12)
LATER = datetime(2025, 3, 5, 13)

NUMBER_VARIANTS = [
    None,
    "",
    " ",
    "NULL",
    "NaN",
    "Infinity",
    "1e2",
    "12d",
    "0x1F",
    "250.",
    ".5",
    "2 50",
    "250\n",
    "\t250",
    "٢٥٠",
    "+250",
    " 250 ",
    "000250",
    "-0",
    "-7",
    "250,5",
    "250.25",
    "1.024,00",
    "2147483648",
    "61.5%",
    "%",
]
CODE_VARIANTS = [None, "", "7", " 7 ", "00007", "000007", "+7", "7.0", "7\t", "N/D"]

_HEADER = ",".join(ACCESS_COLUMNS)
_FILES = [
    ("accesses", ""),
    ("accesses", "\r\n\n"),
    ("accesses", _HEADER),
    (
        "accesses",
        f'\n{_HEADER}\r\n\r\n2020,1,"A ""B"",\r\nC\n\nD",05\r\n""\n \n,,,,,,,,,,,,,x\n#1,\\,"\\"',
    ),
    ("accesses", "a,b\n1,2,3\n"),
    ("exams", 'Año,AÑO,"a, b",,""\n'),
    ("../other", "x,x\n1,2\n"),
    ("survey", "x,x\n1,2\n"),
]
_PAGES = [
    (0, NOON, '[{"estu_consecutivo": "old", "punt_global": "250"}]'),
    (0, LATER, '[{"estu_consecutivo": "cut off"}, {"estu_'),
    (1, NOON, '[{"estu_consecutivo": "replaced by an empty page"}]'),
    (1, NOON, " [ ] "),
    (
        2,
        NOON,
        '[{"cole_depto_ubicacion": "Nari\\u00f1o", "extra": [1], "punt_global": " 300"}, {}]\n',
    ),
    (2, LATER, '{"estu_consecutivo": "not an array"}'),
    (3, NOON, "[{}, null]"),
    (4, NOON, "[{}, 3]"),
    (5, NOON, "[{}] trailing"),
    (6, NOON, "[{'periodo': '20201'}]"),
    (7, NOON, "null"),
    (8, NOON, ""),
    (9, NOON, None),
    (10, NOON, "[[{}]]"),
]
_BLOCK = {
    "dt": 1741176000,
    "main": {"temp": 20, "humidity": 70.0},
    "weather": [{"main": "Rain"}],
    "pop": 1,
}
_RESPONSES = [
    ("Ties", NOON, json.dumps({"list": [_BLOCK, {**_BLOCK, "pop": 0.5}]})),
    (
        "Ties",
        NOON,
        json.dumps({"list": [{"dt": 1741176000.0, "weather": []}, {"pop": 0.1}, None]}),
    ),
    ("ties", LATER, json.dumps({"list": [_BLOCK], "unknown": {"a": 1}})),
    ("Same rain", LATER, json.dumps({"list": [_BLOCK]})),
    ("Cut off", NOON, json.dumps({"list": [_BLOCK]})[:-1]),
    ("Not an object", NOON, json.dumps([{"list": [_BLOCK]}])),
    ("No list", NOON, '{"list": null}'),
]

EDGE_CASE_ROWS = {
    "exam_results": [
        {"estu_consecutivo": "only an id"},
        *(
            {
                "estu_consecutivo": "score",
                "periodo": "20221",
                "cole_cod_mcpio_ubicacion": "7",
                "punt_global": text,
            }
            for text in NUMBER_VARIANTS
        ),
        *(
            {
                "estu_consecutivo": "ñ",
                "periodo": "2009x",
                "punt_global": "199",
                "punt_matematicas": text,
            }
            for text in NUMBER_VARIANTS
        ),
        *(
            {
                "estu_consecutivo": "",
                "periodo": period,
                "cole_cod_mcpio_ubicacion": code,
                "cole_cod_depto_ubicacion": code,
                "cole_depto_ubicacion": name,
                "cole_jornada": "",
                "fami_tieneinternet": "Sí",
                "punt_global": "300",
            }
            for code in CODE_VARIANTS
            for period, name in [
                ("20221", "Güiñá"),
                ("2022", "a"),
                (" 2022", None),
                ("202", ""),
            ]
        ),
    ],
    "internet_accesses": [
        {},
        {},
        *(
            {
                "ano": text,
                "trimestre": text,
                "velocidad_bajada": "1",
                "no_de_accesos": "0",
            }
            for text in NUMBER_VARIANTS
        ),
        *(
            {
                "ano": "2022",
                "cod_municipio": "7",
                "velocidad_bajada": text,
                "no_de_accesos": text,
            }
            for text in NUMBER_VARIANTS
        ),
        *(
            {
                "ano": "2021",
                "cod_municipio": code,
                "velocidad_bajada": "0,01",
                "no_de_accesos": "0",
            }
            for code in CODE_VARIANTS * 2
        ),
    ],
    "survey_persons": [
        {},
        *({"cod_mpio": code, "grupo": "a", "corte": "x"} for code in CODE_VARIANTS),
        {"cod_mpio": "7", "grupo": "d", "hogar": "x"},
        {"cod_mpio": "8", "grupo": "B"},
        {"cod_mpio": "9", "grupo": "B "},
        *(
            {
                "cod_mpio": "7",
                "grupo": "C",
                "fex": text,
                "zona": text,
                **dict.fromkeys(INDICATORS, "1"),
                "i3": text,
            }
            for text in NUMBER_VARIANTS
        ),
    ],
    "education_stats": [
        {},
        *[
            {
                "ano": "2022",
                "codigo_municipio": "7",
                "poblacion_5_16": "10",
                "cobertura_neta": "50%",
            }
        ]
        * 2,
        {
            "ano": " 2022",
            "codigo_municipio": "00007",
            "poblacion_5_16": "+10",
            "cobertura_neta": "%50,0",
            "etc": "x",
        },
        *(
            {
                "ano": "2022",
                "codigo_municipio": "8",
                "poblacion_5_16": "1",
                "desercion": t,
            }
            for t in NUMBER_VARIANTS
        ),
        *(
            {"ano": text, "codigo_municipio": "9", "poblacion_5_16": text}
            for text in NUMBER_VARIANTS
        ),
    ],
    "csv_files": [
        {
            "file_id": -index,
            "dataset": dataset,
            "file_name": "odd.csv",
            "landed_at": NOON,
            "content": content,
        }
        for index, (dataset, content) in enumerate(_FILES, start=1)
    ],
    "exam_api_pages": [
        {
            "request_id": 10**6 + index,
            "page_offset": -1 - offset,
            "fetched_at": fetched_at,
            "body": body,
        }
        for index, (offset, fetched_at, body) in enumerate(_PAGES)
    ],
    "forecast_responses": [
        {
            "response_id": 10**6 + index,
            "city": city,
            "fetched_at": fetched_at,
            "body": body,
        }
        for index, (city, fetched_at, body) in enumerate(_RESPONSES)
    ],
    "employees": [
        {"id": -1},
        *[
            {
                "id": -2,
                "salario": float("nan"),
                "antiguedad": 1,
                "satisfaccion": 5.1,
                "abandono": 1,
            }
        ]
        * 2,
        {
            "id": -3,
            "salario": float("inf"),
            "antiguedad": 1,
            "dept": "",
            "satisfaccion": 0.9,
            "abandono": 0,
        },
        {"id": -4, "antiguedad": 1, "satisfaccion": float("-inf"), "abandono": 0},
        {"id": -5, "antiguedad": 1, "satisfaccion": 2.5, "abandono": 2},
        *(
            {
                "id": -n,
                "antiguedad": 0,
                "dept": f"Unit {n}",
                "satisfaccion": 3.5,
                "abandono": 0,
            }
            for n in range(6, 20)
        ),
    ],
}
