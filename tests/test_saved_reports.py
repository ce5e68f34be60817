"""Report formats checked byte for byte against reports saved by an earlier
deployment: rows rebuilt to give the same figures must give exactly the same
lines."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from richlens.operators.aggregates import truncated_mean
from richlens.plans import people, raw_lines, text
from richlens.sources.lines import read_lines
from richlens.plans.reports import shares_of_summary
from richlens.sources.reports import read_sector_summary
from richlens.sources.sinks import format_sector_share_report, format_sector_summary_report, write_key_value

# Saved sector summary report: sector (spaces as "_"), then "", "0.0%", count,
# total worth, truncated mean and richest name, joined by three spaces.
SAVED_SUMMARY = [
    'Automotive\t   0.0%   73   525300   7195.0   Elon_Musk',
    'Construction_&_Engineering\t   0.0%   45   118500   2633.0   Diane_Hendricks',
    'Diversified\t   0.0%   187   905200   4840.0   Mukesh_Ambani',
    'Energy\t   0.0%   100   453500   4535.0   Low_Tuck_Kwong',
    'Fashion_&_Retail\t   0.0%   266   1698800   6386.0   Bernard_Arnault_&_family',
    'Finance_&_Investments\t   0.0%   372   1605100   4314.0   Warren_Buffett',
    'Food_&_Beverage\t   0.0%   212   957200   4515.0   Zhong_Shanshan',
    'Gambling_&_Casinos\t   0.0%   25   120500   4820.0   Miriam_Adelson_&_family',
    'Healthcare\t   0.0%   201   643200   3200.0   Cyrus_Poonawalla',
    'Logistics\t   0.0%   40   239500   5987.0   Klaus-Michael_Kuehne',
    'Manufacturing\t   0.0%   324   1019000   3145.0   Reinhold_Wuerth_&_family',
    'Media_&_Entertainment\t   0.0%   91   427500   4697.0   Michael_Bloomberg',
    'Metals_&_Mining\t   0.0%   74   446800   6037.0   Gina_Rinehart',
    'Real_Estate\t   0.0%   193   657400   3406.0   Lee_Shau_Kee',
    'Service\t   0.0%   53   173400   3271.0   Wang_Wei',
    'Sports\t   0.0%   39   134500   3448.0   Jerry_Jones',
    'Technology\t   0.0%   314   1877900   5980.0   Jeff_Bezos',
    'Telecom\t   0.0%   31   203500   6564.0   Carlos_Slim_Helu_&_family',
]

# Saved share report of the same sectors: index by sector descending, then the
# sector, its percentage of all worth, count, total, mean and richest name.
SAVED_SHARES = [
    '0\tTelecom   1.66710358161025%   31   203500   6564.0   Carlos Slim Helu & family',
    '1\tTechnology   15.384048235409772%   314   1877900   5980.0   Jeff Bezos',
    '2\tSports   1.1018448733492807%   39   134500   3448.0   Jerry Jones',
    '3\tService   1.4205197103253924%   53   173400   3271.0   Wang Wei',
    '4\tReal Estate   5.385522823344365%   193   657400   3406.0   Lee Shau Kee',
    '5\tMetals & Mining   3.660254939869581%   74   446800   6037.0   Gina Rinehart',
    '6\tMedia & Entertainment   3.5021463446603533%   91   427500   4697.0   Michael Bloomberg',
    '7\tManufacturing   8.347806140839532%   324   1019000   3145.0   Reinhold Wuerth & family',
    '8\tLogistics   1.9620211685290165%   40   239500   5987.0   Klaus-Michael Kuehne',
    '9\tHealthcare   5.269194219615296%   201   643200   3200.0   Cyrus Poonawalla',
    '10\tGambling & Casinos   0.9871547006586493%   25   120500   4820.0   Miriam Adelson & family',
    '11\tFood & Beverage   7.8415309499623165%   212   957200   4515.0   Zhong Shanshan',
    '12\tFinance & Investments   13.149228298980896%   372   1605100   4314.0   Warren Buffett',
    '13\tFashion & Retail   13.916833240488907%   266   1698800   6386.0   Bernard Arnault & family',
    '14\tEnergy   3.71514237965724%   100   453500   4535.0   Low Tuck Kwong',
    '15\tDiversified   7.415538879968542%   187   905200   4840.0   Mukesh Ambani',
    '16\tConstruction & Engineering   0.9707703902742734%   45   118500   2633.0   Diane Hendricks',
    '17\tAutomotive   4.303339122456336%   73   525300   7195.0   Elon Musk',
]


def _rebuilt_people(spark):
    """Per sector n - 1 rows worth 1000 and the named person holding the rest of
    the total, which reproduces every saved count, total, mean and name."""
    rows = []
    pid = 0
    for line in SAVED_SUMMARY:
        key, value = line.split("\t")
        _, _, n, total, _, name = value.split("   ")
        n, total = int(n), int(total)
        category, person = key.replace("_", " "), name.replace("_", " ")
        for _ in range(n - 1):
            pid += 1
            rows.append((pid, 1000, category, f"filler {pid}"))
        pid += 1
        rows.append((pid, total - 1000 * (n - 1), category, person))
    return spark.createDataFrame(rows, "person_id bigint, final_worth bigint, category string, person_name string")


def _lines(folder):
    out = []
    for part in sorted(os.listdir(folder)):
        if part.startswith("part-"):
            with open(os.path.join(folder, part), encoding="utf-8") as fh:
                out.extend(fh.read().splitlines())
    return out


def test_summary_report_lines(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="richlens-saved-"), "summary")
    summary = people.sector_summary_of(_rebuilt_people(spark))
    write_key_value(format_sector_summary_report(summary), out)
    assert sorted(_lines(out)) == sorted(SAVED_SUMMARY)


def test_share_report_lines_in_order(spark):
    root = tempfile.mkdtemp(prefix="richlens-saved-")
    summary = people.sector_summary_of(_rebuilt_people(spark))
    write_key_value(format_sector_summary_report(summary), f"{root}/summary")
    shares = shares_of_summary(read_sector_summary(spark, f"{root}/summary"))
    write_key_value(format_sector_share_report(shares), f"{root}/shares", order=[F.col("_idx")])
    assert _lines(f"{root}/shares") == SAVED_SHARES


def test_saved_means_follow_from_saved_totals(spark):
    rows = [(int(v.split("   ")[2]), int(v.split("   ")[3]), float(v.split("   ")[4]))
            for v in (line.split("\t")[1] for line in SAVED_SUMMARY)]
    df = spark.createDataFrame(rows, "n bigint, t bigint, mean double")
    assert df.where(truncated_mean("t", "n") != F.col("mean")).count() == 0


# Saved word count report: word, tab, occurrences.
SAVED_WORD_COUNTS = [
    'dwedwe\t2', 'sgybqwuysqwgyusgqw,sqwyugqwuy\t1', 'swqgsqwtsg\t1',
]

# Saved sector count report: sector, tab, people counted.
SAVED_SECTOR_COUNTS = [
    'Automotive\t73', 'Construction & Engineering\t45', 'Diversified\t187',
    'Energy\t100', 'Fashion & Retail\t266', 'Finance & Investments\t372',
    'Food & Beverage\t212', 'Gambling & Casinos\t25', 'Healthcare\t201',
    'Logistics\t40', 'Manufacturing\t324', 'Media & Entertainment\t91',
    'Metals & Mining\t74', 'Real Estate\t193', 'Service\t53',
    'Sports\t39', 'Technology\t314', 'Telecom\t31',
]

# Saved strict age report, one ordered file: age text, tab, people counted.
SAVED_AGE_TEAM = [
    '101\t1', '18\t1', '19\t1', '20\t1', '21\t2', '26\t2', '27\t2', '28\t1',
    '29\t1', '30\t4', '31\t1', '32\t2', '33\t3', '34\t4', '35\t6', '36\t8',
    '37\t9', '38\t9', '39\t10', '40\t18', '41\t19', '42\t12', '43\t22', '44\t14',
    '45\t22', '46\t26', '47\t26', '48\t20', '49\t36', '50\t41', '51\t37', '52\t59',
    '53\t62', '54\t56', '55\t71', '56\t63', '57\t75', '58\t82', '59\t81', '60\t87',
    '61\t71', '62\t54', '63\t59', '64\t54', '65\t68', '66\t74', '67\t72', '68\t72',
    '69\t61', '70\t65', '71\t63', '72\t63', '73\t69', '74\t58', '75\t55', '76\t52',
    '77\t63', '78\t53', '79\t45', '80\t41', '81\t42', '82\t46', '83\t29', '84\t17',
    '85\t34', '86\t18', '87\t29', '88\t23', '89\t12', '90\t18', '91\t11', '92\t7',
    '93\t9', '94\t11', '95\t8', '96\t3', '97\t4', '98\t2', '99\t4',
]


def _write_lines(lines, name):
    d = tempfile.mkdtemp(prefix="richlens-saved-")
    with open(os.path.join(d, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return d


def test_word_count_report_lines(spark):
    text_lines = [line.split("\t")[0] for line in SAVED_WORD_COUNTS for _ in range(int(line.split("\t")[1]))]
    notes = spark.createDataFrame([(i, t) for i, t in enumerate(text_lines)], "note_id bigint, body string")
    out = os.path.join(tempfile.mkdtemp(prefix="richlens-saved-"), "words")
    write_key_value(text.word_count_of(notes), out, key="word", value="n")
    assert sorted(_lines(out)) == sorted(SAVED_WORD_COUNTS)


def test_sector_count_report_lines(spark):
    rows = []
    for line in SAVED_SECTOR_COUNTS:
        sector, n = line.split("\t")
        rows += [(len(rows) + k, sector) for k in range(int(n))]
    listed = spark.createDataFrame(rows, "person_id bigint, category string")
    out = os.path.join(tempfile.mkdtemp(prefix="richlens-saved-"), "sectors")
    write_key_value(people.category_counts_of(listed), out, key="category", value="n")
    assert sorted(_lines(out)) == sorted(SAVED_SECTOR_COUNTS)


def test_age_team_report_lines_in_order(spark):
    csv = []
    for line in SAVED_AGE_TEAM:
        age, n = line.split("\t")
        csv += [f"{len(csv)},1000,Sector,Person {len(csv)},{age},Land" for _ in range(int(n))]
    lines = read_lines(spark, _write_lines(csv, "people.csv"))
    out = os.path.join(tempfile.mkdtemp(prefix="richlens-saved-"), "ages")
    counts = raw_lines.age_counts_strict_of(lines)
    write_key_value(counts, out, key="age", value="n", order=[F.col("age")])
    assert _lines(out) == SAVED_AGE_TEAM
