FROM {{build_audience}} SEMI JOIN {{filter_score_threshold}} USING (renter_id)
