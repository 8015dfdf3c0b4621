-- For the ten lowest-id vectors, the three most similar other vectors by cosine.
WITH questions AS (SELECT vec_id, embedding FROM embeddings ORDER BY vec_id LIMIT 10),
usable AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
    WHERE embedding IS NOT NULL
      AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) = 0
      AND list_sum(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x * x)) > 0
),
q AS (SELECT u.* FROM usable u JOIN questions USING (vec_id)),
s AS (SELECT u.* FROM usable u WHERE vec_id NOT IN (SELECT vec_id FROM questions)),
pairs AS (
    SELECT q.vec_id AS question_id, s.vec_id,
           list_dot_product(q.v, s.v) / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(s.v, s.v))) AS similarity
    FROM q JOIN s ON len(q.v) = len(s.v)
)
SELECT question_id, CAST(rank AS INTEGER) AS rank, vec_id, similarity FROM (
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY similarity DESC, vec_id) AS rank
    FROM pairs) WHERE rank <= 3
