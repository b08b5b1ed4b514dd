-- Split nodes per model version and feature, with the feature's share of the version's splits.
WITH docs AS (
  SELECT model_name, version, objective, CAST(document AS JSON) AS d FROM model_documents
), models AS (
  SELECT model_name, version, objective,
         CASE WHEN objective = 'binary:logistic' THEN ln(p / (1 - p)) ELSE p END AS base_margin,
         CAST(d -> '$.learner.feature_names' AS VARCHAR[]) AS names,
         CAST(d -> '$.learner.gradient_booster.model.trees' AS JSON[]) AS trees
  FROM (SELECT *, CAST(regexp_replace(d ->> '$.learner.learner_model_param.base_score', '[\[\]\s]', '', 'g') AS DOUBLE) AS p
        FROM docs)
), trees AS (
  SELECT model_name, version, objective, base_margin, names, unnest(trees) AS tree,
         generate_subscripts(trees, 1) - 1 AS tree_id
  FROM models
), nodes AS (
  SELECT model_name, version, objective, base_margin, names, tree_id,
         unnest(CAST(tree -> 'left_children' AS INTEGER[])) AS l,
         unnest(CAST(tree -> 'right_children' AS INTEGER[])) AS r,
         unnest(CAST(tree -> 'split_indices' AS INTEGER[])) AS f,
         unnest(CAST(tree -> 'split_conditions' AS DOUBLE[])) AS c,
         unnest(CAST(tree -> 'default_left' AS INTEGER[])) AS dl,
         generate_subscripts(CAST(tree -> 'left_children' AS INTEGER[]), 1) - 1 AS node_id
  FROM trees
), per AS (
  SELECT model_name, version::INTEGER AS version, names[f + 1] AS feature_name, count(*)::BIGINT AS splits,
         count(DISTINCT tree_id)::BIGINT AS trees
  FROM nodes WHERE l <> -1 GROUP BY model_name, version, names[f + 1]
)
SELECT *, splits / sum(splits) OVER (PARTITION BY model_name, version) AS share FROM per
