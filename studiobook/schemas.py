"""Schemas of the studio's tables and of the derived tables."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
TS = T.TimestampNTZType()


def _s(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PACKAGES = _s(("package_id", T.StringType()), ("name", T.StringType()),
              ("category", T.StringType()), ("base_price", MONEY),
              ("duration_minutes", T.IntegerType()), ("max_people", T.IntegerType()),
              ("is_active", T.BooleanType()), ("description", T.StringType()),
              ("created_at", TS))

ADDONS = _s(("addon_id", T.StringType()), ("name", T.StringType()),
            ("category", T.StringType()), ("unit_price", MONEY),
            ("is_active", T.BooleanType()))

CUSTOMERS = _s(("customer_id", T.LongType()), ("full_name", T.StringType()),
               ("email", T.StringType()), ("phone", T.StringType()),
               ("package_id", T.StringType()), ("marketing_opt_in", T.BooleanType()),
               ("created_at", TS))

BOOKINGS = _s(("booking_id", T.LongType()), ("customer_id", T.LongType()),
              ("package_id", T.StringType()), ("session_at", TS), ("created_at", TS),
              ("status", T.StringType()), ("party_size", T.IntegerType()),
              ("total", MONEY), ("discount", MONEY), ("payment_method", T.StringType()),
              ("channel", T.StringType()), ("notes", T.StringType()), ("updated_at", TS))

BOOKING_ADDON_LINES = _s(("booking_id", T.LongType()), ("addon_id", T.StringType()),
                         ("quantity", T.IntegerType()), ("amount", MONEY),
                         ("added_at", TS))

SHEET_COLUMNS = ("source_file", "source_row", "booking_ref", "customer_name", "email",
                 "phone", "package_name", "addons", "booking_date", "total", "status",
                 "remarks")

SHEET_ROWS = _s(("source_file", T.StringType()), ("source_row", T.LongType()),
                *[(c, T.StringType()) for c in SHEET_COLUMNS[2:]])

TYPED_SHEET_ROWS = _s(("source_file", T.StringType()), ("source_row", T.LongType()),
                      ("booking_ref", T.LongType()), ("customer_name", T.StringType()),
                      ("email", T.StringType()), ("phone", T.StringType()),
                      ("package_name", T.StringType()), ("addons", T.StringType()),
                      ("booking_date", T.DateType()), ("total", MONEY),
                      ("status", T.StringType()), ("remarks", T.StringType()))

BOOKING_CHANGES = _s(("change_id", T.LongType()), ("booking_id", T.LongType()),
                     ("op", T.StringType()), ("changed_at", TS), ("received_at", TS),
                     ("customer_id", T.LongType()), ("package_id", T.StringType()),
                     ("session_at", TS), ("status", T.StringType()), ("total", MONEY),
                     ("source", T.StringType()))

BOOKING_STATE = _s(("booking_id", T.LongType()), ("customer_id", T.LongType()),
                   ("package_id", T.StringType()), ("session_at", TS),
                   ("status", T.StringType()), ("total", MONEY),
                   ("last_change_id", T.LongType()))

LOADED_BOOKINGS = _s(("booking_id", T.LongType()), ("customer_id", T.LongType()),
                     ("package_id", T.StringType()), ("booking_date", T.DateType()),
                     ("total", MONEY), ("status", T.StringType()),
                     ("origin", T.StringType()))

TABLE_SCHEMAS = {
    "packages": PACKAGES,
    "addons": ADDONS,
    "customers": CUSTOMERS,
    "bookings": BOOKINGS,
    "booking_addon_lines": BOOKING_ADDON_LINES,
    "sheet_rows": SHEET_ROWS,
    "booking_changes": BOOKING_CHANGES,
}
