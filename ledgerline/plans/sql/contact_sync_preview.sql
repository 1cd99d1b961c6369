-- Changed contacts in delivery batches of 5,000, with the body to send.
WITH rec AS (
SELECT DISTINCT c.sf_contact_account_id AS salesforceaccountid,
       c.sf_contactid AS contactid,
       CAST(c.mkt_email AS VARCHAR) AS mkt_email,
       CAST(c.mkt_title AS VARCHAR) AS mkt_title,
       CAST(c.mkt_title_hierarchy AS VARCHAR) AS mkt_title_hierarchy,
       CAST(c.mkt_management_hierarchy AS VARCHAR) AS mkt_management_hierarchy,
       CAST(c.mkt_job_function AS VARCHAR) AS mkt_job_function,
       CAST(c.mkt_department AS VARCHAR) AS mkt_department,
       CAST(c.mkt_decision_type AS VARCHAR) AS mkt_decision_type,
       CAST(c.mkt_enrichment_id AS VARCHAR) AS mkt_enrichment_id_c,
       CAST(c.mkt_segmentation_a AS VARCHAR) AS mkt_segmentation_a,
       CAST(c.mkt_segmentation_b AS VARCHAR) AS mkt_segmentation_b,
       CAST(c.mkt_segmentation_c AS VARCHAR) AS mkt_segmentation_c,
       CAST(c.mkt_segmentation_d AS VARCHAR) AS mkt_segmentation_d,
       CAST(c.mkt_prediction_a AS VARCHAR) AS mkt_prediction_a,
       CAST(c.mkt_prediction_b AS VARCHAR) AS mkt_prediction_b,
       CAST(c.mkt_prediction_c AS VARCHAR) AS mkt_prediction_c,
       CAST(c.mkt_prediction_d AS VARCHAR) AS mkt_prediction_d,
       CAST(c.mkt_primary_contact AS VARCHAR) AS mkt_primary_contact
FROM contact_matrix c
JOIN company_matrix m ON c.sf_contact_account_id = m.company_id AND m.mkt_relevant IN ('1', '0')
JOIN crm_contact r ON c.sf_contactid = r.id
WHERE coalesce(CAST(c.mkt_email AS VARCHAR), '') <> coalesce(r.mkt_email__c, '')
    OR coalesce(CAST(c.mkt_title AS VARCHAR), '') <> coalesce(r.mkt_title__c, '')
    OR coalesce(CAST(c.mkt_title_hierarchy AS VARCHAR), '') <> coalesce(r.mkt_title_hierarchy__c, '')
    OR coalesce(CAST(c.mkt_management_hierarchy AS VARCHAR), '') <> coalesce(r.mkt_management_hierarchy__c, '')
    OR coalesce(CAST(c.mkt_job_function AS VARCHAR), '') <> coalesce(r.mkt_job_function__c, '')
    OR coalesce(CAST(c.mkt_department AS VARCHAR), '') <> coalesce(r.mkt_department__c, '')
    OR coalesce(CAST(c.mkt_decision_type AS VARCHAR), '') <> coalesce(r.mkt_decision_type__c, '')
    OR coalesce(CAST(c.mkt_enrichment_id AS VARCHAR), '') <> coalesce(r.mkt_enrichment_id__c, '')
    OR coalesce(CAST(c.mkt_segmentation_a AS VARCHAR), '') <> coalesce(r.mkt_segmentation_a__c, '')
    OR coalesce(CAST(c.mkt_segmentation_b AS VARCHAR), '') <> coalesce(r.mkt_segmentation_b__c, '')
    OR coalesce(CAST(c.mkt_segmentation_c AS VARCHAR), '') <> coalesce(r.mkt_segmentation_c__c, '')
    OR coalesce(CAST(c.mkt_segmentation_d AS VARCHAR), '') <> coalesce(r.mkt_segmentation_d__c, '')
    OR coalesce(CAST(c.mkt_prediction_a AS VARCHAR), '') <> coalesce(r.mkt_prediction_a__c, '')
    OR coalesce(CAST(c.mkt_prediction_b AS VARCHAR), '') <> coalesce(r.mkt_prediction_b__c, '')
    OR coalesce(CAST(c.mkt_prediction_c AS VARCHAR), '') <> coalesce(r.mkt_prediction_c__c, '')
    OR coalesce(CAST(c.mkt_prediction_d AS VARCHAR), '') <> coalesce(r.mkt_prediction_d__c, '')
    OR coalesce(CAST(c.mkt_primary_contact AS VARCHAR), '') <> coalesce(r.mkt_primary_contact__c, '')
), n AS (
  SELECT *, row_number() OVER (ORDER BY salesforceaccountid NULLS LAST, contactid NULLS LAST, mkt_email NULLS LAST, mkt_title NULLS LAST, mkt_title_hierarchy NULLS LAST, mkt_management_hierarchy NULLS LAST, mkt_job_function NULLS LAST, mkt_department NULLS LAST, mkt_decision_type NULLS LAST, mkt_enrichment_id_c NULLS LAST, mkt_segmentation_a NULLS LAST, mkt_segmentation_b NULLS LAST, mkt_segmentation_c NULLS LAST, mkt_segmentation_d NULLS LAST, mkt_prediction_a NULLS LAST, mkt_prediction_b NULLS LAST, mkt_prediction_c NULLS LAST, mkt_prediction_d NULLS LAST, mkt_primary_contact NULLS LAST) AS r FROM rec
)
SELECT CAST(ceil(r / 5000.0) AS BIGINT) AS batch_id, salesforceaccountid, contactid,
       '{' || concat_ws(',',
         CASE WHEN salesforceaccountid IS NOT NULL THEN '"SALESFORCEACCOUNTID":' || to_json(salesforceaccountid) END,
         CASE WHEN contactid IS NOT NULL THEN '"CONTACTID":' || to_json(contactid) END,
         CASE WHEN mkt_email IS NOT NULL THEN '"MKT_EMAIL":' || to_json(mkt_email) END,
         CASE WHEN mkt_title IS NOT NULL THEN '"MKT_TITLE":' || to_json(mkt_title) END,
         CASE WHEN mkt_title_hierarchy IS NOT NULL THEN '"MKT_TITLE_HIERARCHY":' || to_json(mkt_title_hierarchy) END,
         CASE WHEN mkt_management_hierarchy IS NOT NULL THEN '"MKT_MANAGEMENT_HIERARCHY":' || to_json(mkt_management_hierarchy) END,
         CASE WHEN mkt_job_function IS NOT NULL THEN '"MKT_JOB_FUNCTION":' || to_json(mkt_job_function) END,
         CASE WHEN mkt_department IS NOT NULL THEN '"MKT_DEPARTMENT":' || to_json(mkt_department) END,
         CASE WHEN mkt_decision_type IS NOT NULL THEN '"MKT_DECISION_TYPE":' || to_json(mkt_decision_type) END,
         CASE WHEN mkt_enrichment_id_c IS NOT NULL THEN '"MKT_ENRICHMENT_ID_C":' || to_json(mkt_enrichment_id_c) END,
         CASE WHEN mkt_segmentation_a IS NOT NULL THEN '"MKT_SEGMENTATION_A":' || to_json(mkt_segmentation_a) END,
         CASE WHEN mkt_segmentation_b IS NOT NULL THEN '"MKT_SEGMENTATION_B":' || to_json(mkt_segmentation_b) END,
         CASE WHEN mkt_segmentation_c IS NOT NULL THEN '"MKT_SEGMENTATION_C":' || to_json(mkt_segmentation_c) END,
         CASE WHEN mkt_segmentation_d IS NOT NULL THEN '"MKT_SEGMENTATION_D":' || to_json(mkt_segmentation_d) END,
         CASE WHEN mkt_prediction_a IS NOT NULL THEN '"MKT_PREDICTION_A":' || to_json(mkt_prediction_a) END,
         CASE WHEN mkt_prediction_b IS NOT NULL THEN '"MKT_PREDICTION_B":' || to_json(mkt_prediction_b) END,
         CASE WHEN mkt_prediction_c IS NOT NULL THEN '"MKT_PREDICTION_C":' || to_json(mkt_prediction_c) END,
         CASE WHEN mkt_prediction_d IS NOT NULL THEN '"MKT_PREDICTION_D":' || to_json(mkt_prediction_d) END,
         CASE WHEN mkt_primary_contact IS NOT NULL THEN '"MKT_PRIMARY_CONTACT":' || to_json(mkt_primary_contact) END) || '}' AS payload
FROM n
