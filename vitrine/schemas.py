"""Declared schemas and vocabularies of the e-commerce tables.

Files are always read with these schemas; types are never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Header of the tracker's event export, in file order, and the names we use.
EVENT_FILE_HEADER = ["id_evento", "id_usuario", "tipo_evento", "timestamp_registro", "dados_origem_json"]
EVENT_COLUMNS = ["event_id", "user_id", "event_type", "event_ts", "payload"]

# Header of the product dimension CSV, in file order, and the names we use.
PRODUCT_FILE_HEADER = ["id_produto", "nome_produto", "categoria", "preco_reais"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "price"]
PRODUCT_DDL = "product_id STRING, product_name STRING, category STRING, price DECIMAL(18,2)"

MONEY = T.DecimalType(18, 2)

# Payload JSON keys (as the tracker writes them), our column names and types,
# in the order silver stores them.
PAYLOAD_FIELDS = [
    ("id_produto", "product_id", T.StringType()),
    ("dispositivo", "device", T.StringType()),
    ("sistema_operacional", "os", T.StringType()),
    ("origem_trafego", "traffic_source", T.StringType()),
    ("idade", "age", T.IntegerType()),
    ("genero", "gender", T.StringType()),
    ("renda_mensal_estimada_k", "monthly_income_k", MONEY),
    ("regiao", "region", T.StringType()),
    ("tempo_clique_segundos", "click_seconds", T.IntegerType()),
    ("interacoes_chat_suporte", "support_chats", T.IntegerType()),
    ("cupons_ativos_conta", "active_coupons", T.IntegerType()),
    ("score_satisfacao_nps", "nps_score", T.IntegerType()),
    ("dias_desde_ultima_visita", "days_since_last_visit", T.IntegerType()),
]
PAYLOAD_COLUMNS = [name for _, name, _ in PAYLOAD_FIELDS]
# The payload columns gold keeps: all but the product id, which the join consumes.
GOLD_PAYLOAD_COLUMNS = PAYLOAD_COLUMNS[1:]

SILVER_COLUMNS = ["event_id", "user_id", "event_type", "event_ts"] + PAYLOAD_COLUMNS
GOLD_COLUMNS = ["user_id", "event_type"] + GOLD_PAYLOAD_COLUMNS + ["category", "price"]

# Event kinds written by the tracker (after trimming and lower-casing).
VIEW = "visualizar_produto"
CART = "adicionar_ao_carrinho"
PURCHASE = "finalizar_compra"
SEARCH = "buscar_produto"
REMOVE_FROM_CART = "remover_do_carrinho"

# The category the propensity model targets.
TARGET_CATEGORY = "Eletrônicos"

LAYERS = ("bronze", "silver", "gold")
