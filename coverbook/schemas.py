"""Schemas for the insurance feed and the person table.

Column names are the Vietnamese abbreviations that the source system uses. The funds are BHXH
(social insurance), BHTN (unemployment), BHYT (health) and TNLD (work accidents).
"""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
RATIO = DecimalType(10, 4)
TEXT = StringType()
TIME = TimestampType()

INSURANCE_NUMBER = "so_so_bhxh"
WORKER_ID = "nld_id"
EMPLOYER = "dd_ma_don_vi"
NAME = "ho_ten"
SEX = "gioi_tinh"
PROVINCE = "ma_tinh"
AGE = "tuoi"
OCCUPATION = "nghe_nghiep"

# Placeholder for workers who have not yet been assigned an insurance number.
PROVISIONAL_NUMBER = "XH9999999999"
VALID_AGE_RANGE = (0, 120)

# Recency sort keys: higher values mean a more recent row.
RECORD_RECENCY = ("created_at", "id")
REQUEST_RECENCY = ("changed_at", "change_id")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema``, overriding the types of existing columns and appending new ones."""
    return build_schema(**{field.name: field.dataType for field in schema} | columns)


# The 50 columns of a raw record, in the order of the CSV export.
RECORD_SCHEMA = build_schema(
    # Record ID, worker ID and insurance number.
    id=BIGINT,
    nld_id=BIGINT,
    so_so_bhxh=TEXT,
    # First and last month of coverage.
    thang_bd=TEXT,
    thang_kt=TEXT,
    # Per fund: status, category and coverage duration in years plus months (_bb: compulsory portion).
    tt_tg_bhxh=TEXT,
    dt_tg_bhxh=TEXT,
    nam_tg_bhxh=INT,
    thang_tg_bhxh=INT,
    nam_tg_bhxh_bb=INT,
    thang_tg_bhxh_bb=INT,
    tt_tg_bhtn=TEXT,
    dt_tg_bhtn=TEXT,
    nam_tg_bhtn=INT,
    thang_tg_bhtn=INT,
    tt_tg_bhyt=TEXT,
    dt_tg_bhyt=TEXT,
    nam_tg_bhyt=INT,
    thang_tg_bhyt=INT,
    # Years and months in arrears.
    nam_no_bhxh=INT,
    thang_no_bhxh=INT,
    nam_no_bhtn=INT,
    thang_no_bhtn=INT,
    # Overall status and category.
    tt_tg_bh=TEXT,
    dt_tg_bh=TEXT,
    # Period with the latest employer, coverage end months and current continuous coverage period.
    tu_thang_dvi=TEXT,
    den_thang_dvi=TEXT,
    den_thang_httt=TEXT,
    den_thang_bhtn=TEXT,
    thang_bd_lt=TEXT,
    thang_kt_lt=TEXT,
    so_thang_lt=INT,
    # Flags: has errors, employment ended, continuous coverage, back payment.
    is_errors=INT,
    nghi_viec=INT,
    is_continue=INT,
    truy_dong=INT,
    # Termination date, job code, termination code and employer code.
    den_ngay=TEXT,
    ma_cd=TEXT,
    ma_nhh=TEXT,
    dd_ma_don_vi=TEXT,
    # Per fund: the employer's paid-through month and arrears ratio.
    dd_thang_dong_den_xh=TEXT,
    dd_ty_le_no_bhxh=RATIO,
    dd_thang_dong_den_yt=TEXT,
    dd_ty_le_no_bhyt=RATIO,
    dd_thang_dong_den_tn=TEXT,
    dd_ty_le_no_bhtn=RATIO,
    dd_thang_dong_den_tnld=TEXT,
    dd_ty_le_no_tnld=RATIO,
    # Raw service response and record creation timestamp.
    raw_response=TEXT,
    created_at=TIME,
)
RECORD_COLUMNS = tuple(RECORD_SCHEMA.names)
FLAG_COLUMNS = ("is_errors", "nghi_viec", "is_continue", "truy_dong")
ARREARS_RATIOS = {
    fund: f"dd_ty_le_no_{fund}" for fund in ("bhxh", "bhyt", "bhtn", "tnld")
}

MASTER_SCHEMA = extend_schema(RECORD_SCHEMA, nld_id=TEXT, rank=INT)

# Insurance number, full name, sex, province code and age.
PERSON_SCHEMA = build_schema(
    so_so_bhxh=TEXT, ho_ten=TEXT, gioi_tinh=TEXT, ma_tinh=TEXT, tuoi=INT
)
PERSON_COLUMNS = tuple(PERSON_SCHEMA.names)
PARTITIONED_PERSON_SCHEMA = extend_schema(PERSON_SCHEMA, ma_tinh=BIGINT)

# Schemas for the remaining input tables.
LINE_SCHEMA = build_schema(file_name=TEXT, line_no=BIGINT, line_text=TEXT)
INSURED_PERSON_SCHEMA = extend_schema(PERSON_SCHEMA, batch_no=INT)
FORM_SCHEMA = extend_schema(PERSON_SCHEMA, nghe_nghiep=TEXT, intake_id=BIGINT)
REQUEST_SCHEMA = extend_schema(
    PERSON_SCHEMA, change_id=BIGINT, batch_no=INT, changed_at=TIME, change_type=TEXT
)
# Province code, name, region and the code of the province it will be merged into.
PROVINCE_SCHEMA = build_schema(ma_tinh=TEXT, ten_tinh=TEXT, vung=TEXT, ma_tinh_moi=TEXT)
