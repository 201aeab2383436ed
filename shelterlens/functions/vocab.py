"""Vocabularies the reports filter and label by.

The spellings are data values of the shelter database and must stay as they are
(including 'Post -Op', 'Crytorch' and the bracketed '[Return]').
"""

# Intake types that start a shelter stay counted by the medical reports, in canonical spelling.
QUALIFYING_INTAKES = ["TransferIn", "Stray", "[Return]", "OwnerSurrender"]

# Stages that count an animal as in care for the opening census.
CENSUS_STAGES = [
    "Released", "Pre-Euthanasia", "Foster Program", "Evaluate", "Stray Holding - Feline",
    "Stray Holding - Canine", "Pre-Intake", "Surgery Needed", "Pending Behavior Assessment",
    "Bite Quarantine", "Medical Observation", "Foster Needed", "Medical Treatment",
    "Behavior Observation",
]

# Outcomes that close a stay for the length-of-stay report.
STAY_OUTCOMES = ["PreEuthanasia", "Adoption", "Died", "ReturnToOwner", "TransferOut"]

# Outcomes that count as released alive.
LIVE_OUTCOMES = ["Adoption", "TransferOut", "ReturnToOwner"]

# Stage of animals that wait for surgery.
SURGERY_STAGE = "Surgery Needed"

# The core vaccine of each species, by treatment label.
CORE_VACCINES = {"Cat": "FVRCP Vaccine", "Dog": "DHPP Vaccine"}

FOSTER_LOCATION = "Fosters"
OFF_SITE_LOCATION = "Off Site Clinic"

# Disease definitions: case conditions, conditions for early onset, case band and early-onset band
# (calendar days after a qualifying intake), and whether completed intakes include the month's last day.
DISEASES = {
    "diarrhea": {
        "conditions": ["Diarrhea", "Diarrhea, acute, nonspecific",
                       "Diarrhea and vomiting, acute, nonspecific"],
        "onset_conditions": ["Diarrhea", "Diarrhea, acute, nonspecific",
                             "Diarrhea and vomiting, acute, nonspecific"],
        "case_band": (2, 365), "onset_band": (0, 1), "intake_month_end": "inclusive",
        "placeholders": True, "weight": True,
    },
    "uri": {
        "conditions": ["Kennel cough", "URI, feline"],
        "onset_conditions": ["Kennel cough", "URI, feline"],
        "case_band": (4, 365), "onset_band": (0, 3), "intake_month_end": "exclusive",
        "placeholders": True, "weight": True,
    },
    "parvo": {
        "conditions": ["Parvovirus, canine", "Parvovirus, feline, suspected",
                       "Parvovirus, feline, confirmed", "Panleukopenia, feline, suspected",
                       "Panleukopenia, feline, confirmed"],
        "onset_conditions": ["Parvovirus, canine", "Parvovirus, feline, suspected",
                             "Parvovirus, feline, confirmed"],
        "case_band": (4, 365), "onset_band": (0, 3), "intake_month_end": "exclusive",
        "placeholders": False, "weight": False,
    },
    "ringworm": {
        "conditions": ["Ringworm, confirmed"],
        "onset_conditions": ["Ringworm, confirmed"],
        "case_band": (8, 365), "onset_band": (0, 7), "intake_month_end": "exclusive",
        "placeholders": True, "weight": True,
    },
}

# Disease groups for monthly counts and streams: label lists per group; everything else is 'other'.
DISEASE_GROUPS = {
    "diarrhea": DISEASES["diarrhea"]["conditions"],
    "uri": DISEASES["uri"]["conditions"],
    "parvo": DISEASES["parvo"]["conditions"],
    "ringworm": DISEASES["ringworm"]["conditions"],
}

# Chart placeholders: (species, life stage) pairs that always get a zero 'Infected' row per month.
CHART_PLACEHOLDERS = [("Dog", "Adult"), ("Dog", "Puppy"), ("Cat", "Adult"), ("Cat", "Kitten")]

# Procedure vocabularies for the surgical complication reports.
SPAY = ["Ovariohysterectomy"]
NEUTER = ["Orchidectomy", "Orchidectomy, cryptorchid", "Orchidectomy Inguinal",
          "Orchidectomy Intra-Ab Crytorch"]
DENTAL_LABELLED = ["Dental Dehiscence Repair", "Dental Extraction", "Dental Extraction, Difficult",
                   "Dental COHAT (Lv 1-3)", "Dental COHAT (Lv 4-5)"]
DENTAL_ALL = DENTAL_LABELLED + ["COHAT"]
OTHER_PROCEDURES = [
    "Amputation", "Amputation, Digit", "Amputation, Hind Leg", "Amputation, Tail", "Biopsy",
    "Cherry eye repair", "Cruciate Ligament Repair", "Cystotomy", "Ectropion correction",
    "Entropion Correction", "Enucleation", "Esophagostomy tube placement", "Exploratory Laparotomy",
    "Femoral head ostectomy", "Fracture repair", "Hernia repair", "Incision repair",
    "Laceration (minor)", "Mass Removal", "Patella Luxation Surgery", "Rectal Prolapse Repair",
    "Total ear canal ablation", "Total hip replacement", "TPLO", "Urethrostomy, Perineal",
]
# Surgical report lists: procedures counted as surgeries (denominator) and those paired with
# complications (numerator). COHAT is only in the second; the intra-abdominal cryptorchid
# orchidectomy is Neuter in the first and Other in the second.
SURGERY_PROCEDURES = DENTAL_LABELLED + NEUTER + SPAY + OTHER_PROCEDURES
COMPLICATION_PROCEDURES = DENTAL_ALL + NEUTER + SPAY + OTHER_PROCEDURES

SURGICAL_COMPLICATIONS = ["Incision complications", "Surgical complication",
                          "Anesthetic complication", "Anesthetic arrest"]
DENTAL_COMPLICATIONS = ["Dehiscence, dental", "Ranula", "Incision complications",
                        "Surgical complication"]
ALL_COMPLICATIONS = ["Incision complications", "Surgical complication", "Anesthetic complication",
                     "Anesthetic arrest", "Dehiscence, dental", "Ranula"]
DENTAL_REPAIR = "Dental Dehiscence Repair"

# Waiting-time categories: medication names per category and the goal in days.
WAIT_CATEGORIES = {
    "Spay": (["Ovariohysterectomy"], 8),
    "Neuter": (["Orchidectomy", "Orchidectomy, cryptorchid"], 7),
    "Dental": (DENTAL_ALL, 14),
}
WAIT_SPECIES = ["Cat", "Dog", "Rabbit"]
WAIT_STAGES = ["Evaluate", "Post -Op"]

# Kitten mortality age bands by weeks of age (inclusive bounds).
KITTEN_BANDS = [("0-2 wks", 0, 2), ("3-6 wks", 3, 6), ("7-12 wks", 7, 12), ("13-20 wks", 13, 20)]
KITTEN_OUTCOMES = ["Alive", "Died", "Euthanised"]
KITTEN_PROBE_DAYS = [0, 7, 14, 21, 27]

# Public clinic rules: product name patterns in rule order (a later match wins).
CLINIC_PRODUCT_RULES = [("Spay", "Spay"), ("COHAT", "Dental"), ("Neuter", "Neuter")]
CLINIC_SUPPORT_STAFF = "Ezy Support"
CLINIC_SUPPORT_BUSINESS = "ezyVet Software Support"
# Patients left out: trap-neuter-return (TNR in any case) and names that start with Queensv.
CLINIC_TNR_PATTERN = "(?i)tnr"
CLINIC_PATIENT_EXCLUDE = ["^Queensv", CLINIC_TNR_PATTERN]
# Products that go with a surgery but are none.
CLINIC_NO_SURGERY_PATTERN = "(?i)pre-anesthetic|add-on"
CLINIC_CAT_DOG_SPECIES = ["Feline", "Canine"]
# Master problem classes: exact master-problem strings per class; 'No Complications' when none.
CLINIC_NO_PROBLEM = "No Complications"
CLINIC_SIC_PROBLEMS = ["Surgical complication", "Incision complications"]
CLINIC_ANEST_PROBLEMS = ["Anesthetic complication"]
CLINIC_MULTIPLE_PROBLEMS = [
    "Surgical complication,Pyometra,Dehiscence, dental,COHAT 1-2",
    "Vomiting,Surgical complication,Anesthetic arrest,Anemia",
    "Vomiting,Surgical complication,Arrest, anesthetic,Anemia",
]
