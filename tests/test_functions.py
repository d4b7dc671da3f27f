from datetime import datetime

import pytest

from patronscope.functions import flags, parsing

# Synthetic inputs, including deliberately malformed ones, and each function's expected output.
CASES = {
    "zip": {
        "941101234": "94110",
        "CA 94704": "94704",
        "94110.0": "94110",
        "９４１１０": "９４１１０",
        "2138": None,
        "K1A 0B1": None,
        None: None,
    },
    "year": {
        "2013-2014": 2013,
        "2013/14": 2013,
        " 2014-2015": 201,
        "-201x": -201,
        "0099": 99,
        "13": 13,
        **dict.fromkeys(
            ["tbd", "FY14", "", "20.3", "201\t", "201\n", "2e03", "２０１３", None]
        ),
    },
    "number": {
        "4": 4.0,
        " 2.5 ": 2.5,
        ".5": 0.5,
        "5.": 5.0,
        "+1e2": 100.0,
        **dict.fromkeys(
            ["Adult", "4F", "2d", "NaN", "inf", "1e999", "1,5", "0x1p1", "", None]
        ),
    },
    "integer": {
        " +007 ": 7,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(["9223372036854775808", "1.0", "1e1", "-", "1\n"]),
    },
    "boolean": {"TRUE": True, "false": False, "y": None, "1": None, " true": None},
    "timestamp": {
        "2005-03-01": datetime(2005, 3, 1),
        "2011-03-13 02:30:00": datetime(2011, 3, 13, 2, 30),
        "07/01/1998": datetime(1998, 7, 1),
        **dict.fromkeys(
            ["2009-02-30", "13/01/1998", "2005", "2005-03-01 24:00:00", "today"]
        ),
    },
    "text": {"NA": None, "": None, "#N/A N/A": None, " NA": " NA", "na": "na"},
    "yes": {"yes": 1, "YES": 1, "yEs": 1, " yes": 0, "y": 0, None: 0},
    "presence": {"": 1, "unknown": 1, None: 0},
    "records": {
        'a,b\r\n\r\n1,"x\n\ny"\n \n2,3': ["a,b", '1,"x\n\ny"', " ", "2,3"],
        '\ufeff"a\nb"\n5" seat\n7" seat\n': ['"a\nb"', '5" seat', '7" seat'],
        "lone\rreturn\n": ["lone\rreturn"],
        "": [],
    },
    "fields": {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""","",': ["a,b", 'say "hi"', "", ""],
        '"$1\\", "x"': ["$1\\", ' "x"'],
        '""""': ['"'],
    },
}


def test_two_column_functions(spark):
    pairs = [(1, 0), (0, 0), (None, 2), (1, 4), (None, None)]
    result_df = spark.createDataFrame(pairs, "a int, b int").select(
        flags.safe_ratio("a", "b"),
        flags.match_flag("a", "b"),
        flags.first_non_null("a", "b"),
        flags.threshold_flag("a"),
    )
    assert result_df.collect() == [
        (0.0, 0, 1, 1),
        (0.0, 1, 0, 0),
        (0.0, 0, 2, 0),
        (0.25, 0, 1, 1),
        (0.0, 0, None, 0),
    ]


def test_clean_zip_returns_null_for_numeric_code_missing_leading_zero(spark):
    zip_codes_df = spark.createDataFrame([(94110,), (2138,)], "code bigint")
    assert zip_codes_df.select(parsing.clean_zip("code")).collect() == [
        ("94110",),
        (None,),
    ]


def test_infers_narrowest_type_that_fits_all_values(spark):
    columns = {
        "bigint": ["1", " -02", None],
        "double": ["1", "1e1", "99999999999999999999"],
        "double, as nothing is known": [None],
        "boolean": ["true", "FALSE"],
        "string": ["1", "true"],
    }
    rows = [(name, value) for name, values in columns.items() for value in values]
    inferred_df = (
        spark.createDataFrame(rows, "name string, text string")
        .groupBy("name")
        .agg(parsing.infer_type("text"))
    )
    assert dict(inferred_df.collect()) == {name: name.split(",")[0] for name in columns}
