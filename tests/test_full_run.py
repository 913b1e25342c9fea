"""The whole run on a small hand-checked fixture, compared byte for byte."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from lodgeflow.plans.feeds import merge_bookings
from lodgeflow.plans.full_run import run_merge_and_reports
from lodgeflow.run_files import main
from lodgeflow.session import new_work_dir
from lodgeflow.sources.csv_files import read_bookings_positional, read_feed_csv, read_report, write_report

# Made-up feed files. Row notes: a quoted name with a comma and doubled quotes;
# a canceled row; zero and negative night counts; a revenue tie between
# 2017-February and 2017-October; a 2.675 rate that rounds to 2.67; segment
# ties decided by byte order; lower-case 'canceled' counting as not canceled.
HOTEL_CSV = """hotel,booking_status,lead_time,arrival_year,arrival_month,arrival_date_week_number,arrival_date_day_of_month,stays_in_weekend_nights,stays_in_week_nights,market_segment_type,country,avg_price_per_room,email
"City, ""Old"" Town",0,10,2016,July,27,1,1,2,Online TA,PRT,100.00,h1@example.com
City,1,5,2016,July,27,2,0,2,Online TA,GBR,80.00,h2@example.com
Resort,0,7,2016,July,28,9,0,0,Walk-in,ESP,90.00,h3@example.com
Resort,0,3,2017,July,28,10,-1,3,Walk-in,FRA,50.00,h4@example.com
City,0,20,2017,February,6,8,0,2,Groups,,75.00,h5@example.com
City,0,20,2017,October,41,9,1,0,Corporate,DEU,150.00,h6@example.com
City,0,1,2017,March,10,6,0,1,Direct,PRT,2.675,h7@example.com
"""
RESERVATIONS_CSV = """Booking_ID,stays_in_weekend_nights,stays_in_week_nights,lead_time,arrival_year,arrival_month,arrival_date,market_segment_type,avg_price_per_room,booking_status
R1,2,3,30,2018,10,2,Online,65.50,Not_Canceled
R2,1,1,4,2018,10,6,Online,200.00,Canceled
R3,0,2,9,2016,7,15,Offline,60.25,
R4,0,1,2,2018,12,24,Complementary,0,Not_Canceled
R5,1,0,6,2018,3,3,aviation,40.00,canceled
R6,0,1,8,2018,5,1,Online,-1.00,Not_Canceled
R7,0,1,3,2018,1,5,Online,99.00,Canceled
"""
PRICE = ("2016-July\t420.50\n2018-October\t327.50\n2017-October\t150.00\n"
         "2017-February\t150.00\n2018-March\t40.00\n2017-March\t2.67\n")
MARKET_SEGMENT = ("February\tGroups\nMarch\tDirect\nMay\tOnline\nJuly\tWalk-in\n"
                  "October\tCorporate\nDecember\tComplementary\n")


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def _file_text(folder: str) -> str:
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    assert len(parts) == 1
    return open(parts[0]).read()


@pytest.fixture()
def fixture_feeds(spark):
    folder = new_work_dir(spark, "golden")
    os.makedirs(folder)
    hotel = read_feed_csv(spark, _write(folder, "hotel.csv", HOTEL_CSV))
    reservations = read_feed_csv(spark, _write(folder, "reservations.csv", RESERVATIONS_CSV))
    return folder, hotel, reservations


def test_reports_match_hand_worked_files(spark, fixture_feeds):
    folder, hotel, reservations = fixture_feeds
    prefix = os.path.join(folder, "out") + "/"
    lines = run_merge_and_reports(spark, hotel, reservations, prefix, os.path.join(folder, "merged"))
    assert _file_text(prefix + "Price") == PRICE
    assert _file_text(prefix + "MarketSegment") == MARKET_SEGMENT
    got = sorted((r.report, r.line_no, r.key, r.value) for r in lines.collect())
    assert [g for g in got if g[0] == "Price"][0] == ("Price", 1, "2016-July", "420.50")
    assert len(got) == 12

    merged = read_bookings_positional(spark, os.path.join(folder, "merged"))
    prices = sorted(str(r.price) for r in merged.collect())
    assert prices == sorted(["300.00", "160.00", "0.00", "-1.00", "150.00", "150.00", "2.67",
                             "327.50", "400.00", "120.50", "0.00", "40.00", "-1.00", "99.00"])


def test_existing_report_output_stops_the_run(spark, fixture_feeds):
    folder, hotel, reservations = fixture_feeds
    prefix = os.path.join(folder, "again")
    os.makedirs(prefix + "MarketSegment")
    merged = os.path.join(folder, "merged-again")
    with pytest.raises(FileExistsError):
        run_merge_and_reports(spark, hotel, reservations, prefix, merged)
    assert not os.path.exists(merged)


def test_command_runs_on_files(spark, fixture_feeds):
    folder = fixture_feeds[0]
    main([os.path.join(folder, "hotel.csv"), os.path.join(folder, "reservations.csv"), os.path.join(folder, "cli-")])
    assert _file_text(os.path.join(folder, "cli-Price")) == PRICE
    main(["--merged", os.path.join(folder, "cli-Merged"), os.path.join(folder, "again-")])
    assert _file_text(os.path.join(folder, "again-Price")) == PRICE
    assert _file_text(os.path.join(folder, "again-MarketSegment")) == MARKET_SEGMENT
    with pytest.raises(FileExistsError):
        main(["--merged", os.path.join(folder, "cli-Merged"), os.path.join(folder, "again-")])


def test_segment_names_stay_whole_in_report_files(spark):
    names = ["On\nline", "Tab\tbed", ' "Edge" ', "plain, name"]
    rows = spark.createDataFrame([(i, f"k{i}", n) for i, n in enumerate(names)], "place int, month string, segment string")
    path = new_work_dir(spark, "report")
    write_report(rows, path, order=["place"], fields=["month", "segment"])
    assert [(r.line_no, r.value) for r in read_report(spark, path).collect()] == list(enumerate(names, 1))


def test_bad_rate_fails_even_with_negative_nights(spark, fixture_feeds):
    _, hotel, reservations = fixture_feeds
    bad = hotel.withColumn("avg_price_per_room", F.when(F.col("stays_in_weekend_nights") == "-1", "abc").otherwise("1"))
    with pytest.raises(Exception, match="not a finite number: abc"):
        merge_bookings(bad, reservations).collect()


def test_wrong_cell_count_fails_the_positional_read(spark):
    folder = new_work_dir(spark, "short")
    os.makedirs(folder)
    path = _write(folder, "short.csv", "a,b,c,d,e,f,g,h\n0,2024,1,0,1,Direct,PRT\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_bookings_positional(spark, path).select("price").collect()
