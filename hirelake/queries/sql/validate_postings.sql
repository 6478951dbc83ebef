SELECT arrival, accepted, errors, location_country, work_modality, employment_type, salary_min,
    salary_max, salary_currency
FROM {{validated: {{records}}}}
