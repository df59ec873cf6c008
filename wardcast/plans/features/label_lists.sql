-- One row with every accepted label, in the order of its slot or value.
SELECT
    ['MSC2a3', 'METAB3', 'ARTHSPIN', 'NEUMENT', 'RESPR4', 'MISCHRT', 'SKNAUT', 'GIBLEED',
     'INFEC4', 'TRAUMA', 'HEART2', 'RENAL3', 'ROAMI', 'MISCL5', 'ODaBNCA', 'UTI', 'COPD',
     'GYNEC1', 'CANCRB', 'FXDISLC', 'AMI', 'PRGNCY', 'HEMTOL', 'HEART4', 'SEIZURE', 'APPCHOL',
     'CHF', 'GYNECA', NULL, 'PNEUM', 'RENAL2', 'GIOBSENT', 'STROKE', 'CANCRA', 'FLaELEC',
     'MISCL1', 'HIPFX', 'METAB1', 'PERVALV', 'LIVERDZ', 'CATAST', 'CANCRM', 'PERINTL', 'PNCRDZ',
     'RENAL1', 'SEPSIS'] AS conditions,
    ['Internal', 'Laboratory', 'General Practice', 'Surgery', 'Diagnostic Imaging', 'Emergency',
     'Other', 'Pediatrics', 'Rehabilitation', 'Obstetrics and Gynecology', 'Anesthesiology',
     'Pathology', NULL] AS specialties,
    ['EM', 'PL', 'MED', 'SCS', 'RAD', 'SDS', 'SIS', 'SMS', 'ANES', 'SGS', 'SEOA', 'SRS', 'SNS',
     'SAS', 'SUS', NULL, 'SMCD', 'SO'] AS procedures,
    ['Office', 'Independent Lab', 'Urgent Care', 'Outpatient Hospital', 'Inpatient Hospital',
     'Ambulance', 'Other', 'Home', NULL] AS places,
    ['0- 1 month', '1- 2 months', '2- 3 months', '3- 4 months', '4- 5 months', '5- 6 months',
     '6- 7 months', '7- 8 months', '8- 9 months', '9-10 months', '10-11 months',
     '11-12 months'] AS month_labels,
    ['1 day', '2 days', '3 days', '4 days', '5 days', '6 days', '1- 2 weeks', '2- 4 weeks',
     '4- 8 weeks', '26+ weeks'] AS stay_labels,
    ['0', '1-2', '3-4', '5+'] AS comorbidity_labels,
    ['0-9', '10-19', '20-29', '30-39', '40-49', '50-59', '60-69', '70-79', '80+'] AS age_labels
