"""Category labels used in the source extracts, with their numeric encodings and feature indices.

Labels match exactly, including case and internal whitespace.
"""

from wardcast.functions.encoding import Vocabulary

YEARS = ("Y1", "Y2", "Y3")

# Claim year -> table of that year's members and their hospital days in the following year.
LABEL_TABLES = {"Y1": "hospital_days_y2", "Y2": "hospital_days_y3"}
TARGET_YEAR = "Y3"
TARGET_TABLE = "target_members"
MEMBER_TABLES = {**LABEL_TABLES, TARGET_YEAR: TARGET_TABLE}
TRAINING_YEARS = tuple(LABEL_TABLES)

# Values at or above these caps are top-coded as the cap and a plus sign, such as "162+".
PAY_DELAY_CAP = 162
DRUG_COUNT_CAP = 7
LAB_COUNT_CAP = 10

# Hospital days in the label tables are capped at this value.
MAX_HOSPITAL_DAYS = 15

# Time since the year's first service -> month number.
SERVICE_MONTHS = {
    "0- 1 month": 1,
    "1- 2 months": 2,
    "2- 3 months": 3,
    "3- 4 months": 4,
    "4- 5 months": 5,
    "5- 6 months": 6,
    "6- 7 months": 7,
    "7- 8 months": 8,
    "8- 9 months": 9,
    "9-10 months": 10,
    "10-11 months": 11,
    "11-12 months": 12,
}

# Charlson comorbidity band -> score.
COMORBIDITY_SCORES = {"0": 0, "1-2": 2, "3-4": 4, "5+": 6}

# Length of stay -> days. Stays of 8 to 26 weeks are not mapped.
STAY_DAYS = {
    "1 day": 1,
    "2 days": 2,
    "3 days": 3,
    "4 days": 4,
    "5 days": 5,
    "6 days": 6,
    "1- 2 weeks": 11,
    "2- 4 weeks": 21,
    "4- 8 weeks": 42,
    "26+ weeks": 180,
}

# Indicator column -> the age band or sex it encodes.
AGE_INDICATORS = {
    "age5": "0-9",
    "age15": "10-19",
    "age25": "20-29",
    "age35": "30-39",
    "age45": "40-49",
    "age55": "50-59",
    "age65": "60-69",
    "age75": "70-79",
    "age85": "80+",
    "agemiss": None,
}
SEX_INDICATORS = {"sexmale": "M", "sexfemale": "F", "sexmiss": None}

# Diagnosis groups, in the order of the feature columns pcg1 to pcg46.
CONDITIONS = Vocabulary(
    column="primaryconditiongroup",
    prefix="pcg",
    slots=(
        "MSC2a3",
        "METAB3",
        "ARTHSPIN",
        "NEUMENT",
        "RESPR4",
        "MISCHRT",
        "SKNAUT",
        "GIBLEED",
        "INFEC4",
        "TRAUMA",
        "HEART2",
        "RENAL3",
        "ROAMI",
        "MISCL5",
        "ODaBNCA",
        "UTI",
        "COPD",
        "GYNEC1",
        "CANCRB",
        "FXDISLC",
        "AMI",
        "PRGNCY",
        "HEMTOL",
        "HEART4",
        "SEIZURE",
        "APPCHOL",
        "CHF",
        "GYNECA",
        None,
        "PNEUM",
        "RENAL2",
        "GIOBSENT",
        "STROKE",
        "CANCRA",
        "FLaELEC",
        "MISCL1",
        "HIPFX",
        "METAB1",
        "PERVALV",
        "LIVERDZ",
        "CATAST",
        "CANCRM",
        "PERINTL",
        "PNCRDZ",
        "RENAL1",
        "SEPSIS",
    ),
)

# Provider specialties, in the order of the feature columns sp1 to sp13.
SPECIALTIES = Vocabulary(
    column="specialty",
    prefix="sp",
    slots=(
        "Internal",
        "Laboratory",
        "General Practice",
        "Surgery",
        "Diagnostic Imaging",
        "Emergency",
        "Other",
        "Pediatrics",
        "Rehabilitation",
        "Obstetrics and Gynecology",
        "Anesthesiology",
        "Pathology",
        None,
    ),
)

# Procedure groups, in the order of the feature columns pg1 to pg18.
PROCEDURES = Vocabulary(
    column="proceduregroup",
    prefix="pg",
    slots=(
        "EM",
        "PL",
        "MED",
        "SCS",
        "RAD",
        "SDS",
        "SIS",
        "SMS",
        "ANES",
        "SGS",
        "SEOA",
        "SRS",
        "SNS",
        "SAS",
        "SUS",
        None,
        "SMCD",
        "SO",
    ),
)

# Places of service, in the order of the feature columns ps1 to ps9.
PLACES = Vocabulary(
    column="placesvc",
    prefix="ps",
    slots=(
        "Office",
        "Independent Lab",
        "Urgent Care",
        "Outpatient Hospital",
        "Inpatient Hospital",
        "Ambulance",
        "Other",
        "Home",
        None,
    ),
)

VOCABULARIES = (CONDITIONS, SPECIALTIES, PROCEDURES, PLACES)

# Claim column -> the labels that have a feature index or numeric encoding.
CLAIM_LABELS = {
    **{vocabulary.column: vocabulary.labels for vocabulary in VOCABULARIES},
    "lengthofstay": tuple(STAY_DAYS),
    "dsfs": tuple(SERVICE_MONTHS),
    "charlsonindex": tuple(COMORBIDITY_SCORES),
}
