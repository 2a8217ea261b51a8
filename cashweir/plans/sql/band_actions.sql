SELECT *
FROM (
    VALUES ('Low', 'Maintain and monitor'),
        ('Medium', 'Digital budgeting nudge'),
        ('High', 'Proactive affordability contact'),
        ('Critical', 'Specialist support and arrears review')
) policy(risk_band, recommended_action)
