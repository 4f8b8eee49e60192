FROM {{project_audience}}
