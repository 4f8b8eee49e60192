FROM {{latest_score}} WHERE model_version = 'v3.2.0' AND probability >= 0.3
